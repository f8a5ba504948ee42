"""Group cohesion: what its triangle search reads."""

from __future__ import annotations

from knit.operators import triangles as T
from knit.plans.graph_reports import cohesion


def test_only_ties_inside_a_group_are_searched_for_triangles(spark, monkeypatch):
    arcs = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 1)]
    strangers = [(a, b) for a in range(10, 20) for b in range(a + 1, 20)]
    members = spark.createDataFrame([(7, 1), (7, 2), (7, 3), (8, 1), (8, 3), (8, 4), (8, 10), (9, 11)], "group_id long, account_id long")
    searched, close = [], T.close_triangles
    monkeypatch.setattr(T, "close_triangles", lambda fonl: searched.append(fonl) or close(fonl))
    found = cohesion(members, spark.createDataFrame(arcs + strangers, "src long, dst long"))
    assert sorted(map(tuple, found.collect())) == [(7, 3, 3, 1, 1.0, 1.0), (8, 4, 3, 1, 0.5, 1.0), (9, 1, 0, 0, 0.0, 0.0)]
    assert searched[0].selectExpr("sum(size(higher))").first()[0] == 6

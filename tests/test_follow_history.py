"""The change feed's history against an event-by-event replay, and the later reports of the follow table."""

import os
from collections import defaultdict
from datetime import timedelta

import pytest

from knit.plans import follow_history, reconciliation
from knit.sources.tables import read_table
from tests.helpers import assert_matches_sql


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def replayed(spark, data_dir):
    """Periods, and the events in order, by going through the feed one event at a time."""
    rows = {r.change_id: r for r in read_table(spark, data_dir, "follow_changes").collect()}
    events = sorted(((r.event_time, r.change_id, r.follower_id, r.followee_id, r.action.strip().lower()) for r in rows.values()))
    events = [e for e in events if e[4] in ("follow", "unfollow")]
    since, periods = {}, []
    for at, _, s, d, action in events:
        if action == "follow":
            since.setdefault((s, d), at)
        elif (s, d) in since:
            start = since.pop((s, d))
            periods += [(s, d, start, at)] if start < at else []
    return periods + [(*pair, at, None) for pair, at in since.items()], events


def test_periods_equal_a_replay(spark, data_dir):
    expected, _ = replayed(spark, data_dir)
    found = follow_history.follow_periods(spark, data_dir)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    assert_matches_sql(found, data_dir, follow_history.FOLLOW_PERIODS_SQL, ["follower_id", "followee_id", "since"])


def test_growth_equals_a_day_by_day_replay(spark, data_dir):
    _, events = replayed(spark, data_dir)
    held, by_day, expected = defaultdict(set), defaultdict(list), []
    for at, _, s, d, action in events:
        by_day[at.date(), d].append((s, action))
    for (day, d), changes in sorted(by_day.items()):
        before = set(held[d])
        for s, action in changes:
            held[d].add(s) if action == "follow" else held[d].discard(s)
        if held[d] != before:
            expected.append((d, day, len(held[d] - before), len(before - held[d]), len(held[d])))
    found = follow_history.follower_growth(spark, data_dir)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert_matches_sql(found, data_dir, follow_history.FOLLOWER_GROWTH_SQL, ["account_id", "day"])


def test_survival_equals_its_definition(spark, data_dir):
    periods, events = replayed(spark, data_dir)
    end = max(e[0] for e in events)
    lengths = [(((until or end) - since) // timedelta(days=1), until is not None) for _, _, since, until in periods]
    standing, expected = 1.0, []
    for days in sorted({n for n, ended in lengths if ended}):
        at_risk, ended = sum(n >= days for n, _ in lengths), sum(n == days and e for n, e in lengths)
        standing *= 1 - ended / at_risk
        expected.append((days, at_risk, ended, pytest.approx(standing, rel=1e-9)))
    assert sorted(map(tuple, follow_history.follow_survival(spark, data_dir).collect())) == expected


def test_reconciliation_equals_sql_and_counts_shared_arcs(spark, data_dir, scratch_dir):
    assert_matches_sql(reconciliation.edge_dump_reconciliation(spark, data_dir), data_dir, reconciliation.EDGE_DUMP_RECONCILIATION_SQL, ["src", "dst"])
    sides = [spark.createDataFrame(rows, "src long, dst long") for rows in ([(1, 2), (1, 2), (2, 1), (3, 3)], [(1, 2), (3, 3), (4, 5), (4, 5)])]
    assert reconciliation.reconcile(*sides, f"{scratch_dir}/lacking") == 2
    assert set(map(tuple, spark.read.parquet(f"{scratch_dir}/lacking").collect())) == {(2, 1, "follows"), (4, 5, "edge_lines")}

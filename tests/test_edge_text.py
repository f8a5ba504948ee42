"""Edge-list text: parsing rules, the text job's outputs and their formats."""

from __future__ import annotations

import os

import numpy as np
import pytest

from knit.plans.clustering_job import run_clustering_job
from knit.sources import edge_text, sinks

# Edge-list lines made up for the test, including deliberately malformed ones.
PARSED = [
    ("1 2", (1, 2)),
    ("1\t3", (1, 3)),
    ("6 7 ", (6, 7)),
    ("2  3 9 x", (2, 3)),
    ("+4 -5", (4, -5)),
    ("5 6\r", (5, 6)),
    ("-9223372036854775808 1", (-9223372036854775808, 1)),
    ("7\x0b8", (7, 8)),
]
MALFORMED = ["", " 1 2", " # c", "8", "1,2", "1.5 2", "9223372036854775808 1", "NULL 3", "１ 2", "nan 1", "1;2"]


def lines_df(spark, lines):
    return spark.createDataFrame(
        [("f", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string"
    )


def test_parse_rules(spark):
    lines = ["# c"] + [line for line, _ in PARSED] + MALFORMED
    df = lines_df(spark, lines)
    ok = edge_text.edge_lines_ingest(df).orderBy("line_no").collect()
    assert [(r.src, r.dst) for r in ok] == [p for _, p in PARSED]
    bad = edge_text.malformed_edge_lines(df).orderBy("line_no").collect()
    assert [r.line for r in bad] == MALFORMED


def test_repeated_rows_count_once(spark):
    df = lines_df(spark, ["1 2", "x"]).unionAll(lines_df(spark, ["1 2", "x"]))
    assert edge_text.edge_lines_ingest(df).count() == 1
    assert edge_text.malformed_edge_lines(df).count() == 1


def test_malformed_line_fails_the_job_when_asked(spark):
    df = lines_df(spark, ["1 2", "oops"]).select("line")
    with pytest.raises(Exception, match="malformed edge-list line"):
        edge_text.parse_edges(df, on_malformed="error").collect()
    assert edge_text.parse_edges(df, on_malformed="drop").count() == 1


def java_float_text(x: float) -> str:
    """How the JVM prints a 32-bit float: shortest digits, scientific below 1e-3."""
    f = np.float32(x)
    if f == 0:
        return "0.0"
    if 1e-3 <= f < 1e7:
        s = np.format_float_positional(f, unique=True, trim="0")
        return s if "." in s and not s.endswith(".") else s.rstrip(".") + ".0"
    s = np.format_float_scientific(f, unique=True, trim="0")
    mant, exp = s.split("e")
    mant = mant if "." in mant and not mant.endswith(".") else mant.rstrip(".") + ".0"
    return f"{mant}E{int(exp)}"


def test_coefficient_text_format(spark):
    values = [1 / 3, 0.0, 0.0005, 1.0, 2 / 3, 0.1, 1 / 1024, 2 / 9900, 0.00123]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "vertex long, lcc double")
    got = [r.line for r in sinks.local_coefficient_lines(df).collect()]
    assert got[:4] == ["(0,0.33333334)", "(1,0.0)", "(2,5.0E-4)", "(3,1.0)"]
    assert got == [f"({i},{java_float_text(v)})" for i, v in enumerate(values)]


def test_text_job_round_trip(spark, scratch_dir):
    # A made-up paw graph written as text, with a header comment and both directions.
    text = ["# paw", "1 2", "2 1", "2 3", "3 2", "1 3", "3 1", "3 4", "4 3"]
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    with open(os.path.join(src, "edges.txt"), "w") as fh:
        fh.write("\n".join(text) + "\n")
    lines = edge_text.edge_list_scan(spark, src).select("line")
    out = os.path.join(scratch_dir, "out")
    result = run_clustering_job(spark, lines, out, symmetrize=False)
    local = sorted(r.value for r in spark.read.text(os.path.join(out, "local")).collect())
    assert local == ["(1,1.0)", "(2,1.0)", "(3,0.33333334)", "(4,0.0)"]
    summary = [r.value for r in spark.read.text(os.path.join(out, "global")).collect()]
    assert summary == ["RESULT: Global correlation coefficient:0.08333"]
    assert result.local.count() == 4
    with pytest.raises(FileExistsError):
        run_clustering_job(spark, lines, out)


def test_text_job_symmetrizes_one_way_lines(spark, scratch_dir):
    lines = spark.createDataFrame([("1 2",), ("2 3",), ("3 1",), ("3 4",)], "line string")
    out = os.path.join(scratch_dir, "out")
    result = run_clustering_job(spark, lines, out)
    got = {r.vertex: r.lcc for r in result.local.collect()}
    assert got == pytest.approx({1: 1.0, 2: 1.0, 3: 1 / 3, 4: 0.0})


def test_export_reads_back_through_the_job(spark, scratch_dir):
    from knit.plans.follow_tables import write_edge_list
    from knit.plans.follow_graph import local_clustering_of

    pairs = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 4), (2, 1)]
    arcs = spark.createDataFrame(pairs, "src long, dst long")
    path = os.path.join(scratch_dir, "export")
    write_edge_list(arcs, path, partitions=3)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    for name in files:
        with open(os.path.join(path, name)) as fh:
            first = fh.readline()
        assert first.startswith("#")
    lines = edge_text.edge_list_scan(spark, path).select("line")
    out = os.path.join(scratch_dir, "out")
    result = run_clustering_job(spark, lines, out)
    expected = local_clustering_of(arcs, drop_self_loops=True)
    assert sorted(map(tuple, result.local.collect())) == sorted(map(tuple, expected.collect()))


def test_global_summary_line_format(spark):
    df = spark.createDataFrame([(4, 1, 1 / 12, 1 / 6)], "vertices long, triangles long, gcc double, gcc_pairs double")
    assert sinks.global_summary_line(df).collect()[0].line == "RESULT: Global correlation coefficient:0.08333"

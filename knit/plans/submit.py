"""The clustering job as a command: edge-list text files in, coefficients out.

    spark-submit knit/plans/submit.py INPUT OUTPUT [--on-malformed drop]

Writes one ``(vertex,lcc)`` line per vertex under ``OUTPUT/local`` and the
summary line under ``OUTPUT/global``, and prints the summary.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from knit.plans.clustering_job import run_clustering_job
from knit.sources.edge_text import ON_MALFORMED, edge_list_scan


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="submit", description="Local and global clustering coefficients of an edge list.")
    parser.add_argument("input", help="text files with one edge per line: a file, a folder or a glob")
    parser.add_argument("output", help="folder to write to; must not exist")
    parser.add_argument("--on-malformed", choices=ON_MALFORMED, default="error", help="fail on lines that hold no edge, or drop them")
    parser.add_argument("--as-given", action="store_true", help="the input holds both directions of every edge already")
    parser.add_argument("--drop-self-loops", action="store_true", help="leave edges from a vertex to itself out of the degrees")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("clustering").getOrCreate()
    lines = edge_list_scan(spark, args.input).select("line")
    run_clustering_job(spark, lines, args.output, args.on_malformed, not args.as_given, args.drop_self_loops)
    print(spark.read.text(f"{args.output.rstrip('/')}/global").first()["value"])


if __name__ == "__main__":
    main()

"""Which web addresses to keep: fixed rules first, then a tree of path templates learned per host.

Rules name a host, which stands for its subdomains too, and the start of a
path; of several that fit, the longest wins.  Addresses without a rule are
judged by their place in their host's tree:

1. *Templates.*  Level by level, the segments below a node that a good share of
   its pages have in common stay as branches; all others are variable and form
   one branch, ``*``.  A node so has a bounded number of branches, whatever the
   number of addresses.
2. *Merging.*  Branches side by side whose shares of unwanted labelled pages
   can't be told apart statistically become one, with their labels and all that
   lies below them.
3. *Purity.*  A template is rejected where the smoothed share of unwanted pages
   among its labelled ones is high.  Without labels nothing speaks against it.

The tree is ``DEPTH`` segments deep; what lies deeper belongs to the node there.
An address that is null or has no ``://`` has an empty host and path.  Repeated
addresses count each; any other columns are left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from knit.llm.storage import stored
from knit.sources.tables import read_table

DEPTH = 4
#: A branch of its own has this share of its node's pages, and this many at least.
BRANCH_SHARE, BRANCH_PAGES = 0.05, 3
#: Shares that lie within this many standard errors are alike.
ALIKE_ERRORS = 2.0
#: Labelled pages that a template without any is taken to have, half of them unwanted; and the share that rejects.
SMOOTHING, REJECTED = 2.0, 0.8

#: ``verdict, host, start of path``
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the path (A-Z as a-z), and the path up to ``?`` or ``#``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``struct<size, rule, verdict>`` of the longest rule that fits, or null."""
    fits = [
        F.when(
            ((host == of) | host.endswith(f".{of}")) & path.startswith(start),
            F.struct(F.lit(len(of + start)).alias("size"), F.lit(of + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, of, start in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def _branches(pages: DataFrame, segment: Column) -> DataFrame:
    """``at, piece, branch``: the segments of each node that are branches, alike ones under one name."""
    counts = (
        pages.where(segment.isNotNull())
        .groupBy(F.col("node").alias("at"), segment.alias("piece"))
        .agg(F.count(F.lit(1)).alias("pages"), F.count("unwanted").alias("labelled"), F.coalesce(F.sum("unwanted"), F.lit(0)).alias("bad"))
    )
    totals = counts.groupBy(F.col("at").alias("of")).agg(F.sum("pages").alias("all_pages"))
    kept = counts.where(F.col("pages") >= BRANCH_PAGES).join(totals, F.col("at") == F.col("of")).where(F.col("pages") >= BRANCH_SHARE * F.col("all_pages"))
    share = (F.col("bad") + SMOOTHING / 2) / (F.col("labelled") + SMOOTHING)
    kept = kept.withColumn("share", share).withColumn("error", share * (1 - share) / (F.col("labelled") + SMOOTHING))
    # At most 1 / BRANCH_SHARE rows for each node; branches without labels stay by themselves.
    beside = Window.partitionBy("at", F.col("labelled") > 0).orderBy("share", "piece")
    apart = F.col("share") - F.lag("share").over(beside) > ALIKE_ERRORS * F.sqrt(F.col("error") + F.lag("error").over(beside))
    new = F.when((F.col("labelled") == 0) | F.coalesce(apart, F.lit(True)), 1).otherwise(0)
    kept = kept.withColumn("new", new).withColumn("run", F.sum("new").over(beside))
    alike = Window.partitionBy("at", F.col("labelled") > 0, "run")
    return kept.select("at", "piece", F.array_join(F.sort_array(F.collect_set("piece").over(alike)), "|").alias("branch"))


def judged_by_templates(pages: DataFrame) -> DataFrame:
    """Adds ``template`` and ``purity`` to pages with ``host``, ``path`` and ``unwanted`` (1, 0, or null without a label)."""
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    columns = pages.columns
    pages = stored(pages.select("*", F.slice(segments, 1, DEPTH).alias("segments"), F.col("host").alias("node")), "url-level")
    deepest = pages.agg(F.max(F.size("segments"))).first()[0] or 0
    for level in range(deepest):
        segment = F.get("segments", F.lit(level))
        branches = _branches(pages, segment)
        known = pages.join(branches, (F.col("node") == F.col("at")) & (segment == F.col("piece")), "left")
        below = F.concat("node", F.lit("/"), F.coalesce("branch", F.lit("*")))
        pages = stored(known.select(*columns, "segments", F.when(segment.isNull(), F.col("node")).otherwise(below).alias("node")), "url-level")
    purity = (F.coalesce(F.sum("unwanted"), F.lit(0)) + SMOOTHING / 2) / (F.count("unwanted") + SMOOTHING)
    leaves = pages.groupBy(F.col("node").alias("template")).agg(purity.alias("purity"))
    return pages.join(leaves, F.col("node") == F.col("template")).select(*columns, "template", "purity")


def filtered_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, purity`` of each page's ``url``.

    Pages that a rule decides are the labels from which the templates learn.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = split.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    ruled = ruled.select("page_id", "host", "path", "found.rule", F.col("found.verdict").alias("ruled"))
    judged = judged_by_templates(ruled.withColumn("unwanted", F.when(F.col("ruled") == "block", 1).when(F.col("ruled") == "allow", 0)))
    by_tree = F.when(F.col("purity") >= REJECTED, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", by_tree).alias("verdict"), "template", "purity")


def page_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict on the address of every row of ``pages``."""
    return filtered_urls(read_table(spark, data_dir, "pages"))

"""Mixing sources to target weights by systematic sampling.

Sources get shares of the corpus by weight.  A source's rate (target size over
own size) is the number of copies each of its documents is expected to have.
The expected copies are summed up in a fixed order of the source's documents,
one random offset is added, and a document is taken once for each whole number
that the sum passes in its step.  Documents stand in order of size, so the taken
words follow the target closely.

The order is kept by buckets (source, size band, slot): the counts of the
buckets give every document's rank without gathering a source in one task.
Only built-in expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from knit.llm.storage import stored
from knit.sources.tables import read_table

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order of their names, repeated as needed.
WEIGHTS = (1, 2, 3)
#: No document is taken more often than this.
MAX_COPIES = 3
#: Size bands for each doubling of the size, and slots that split a band.
BANDS, SLOTS = 8, 1024


def word_count(text: Column) -> Column:
    """Words in the text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Adds ``target`` to ``source, source_size``: shares of the total size by weight.

    No target is above ``max_copies`` times the source's size; what is cut off
    goes to the other sources by weight.  Sources are filled in order of cap
    over weight: one is full while its cap is below its share of what is left.
    """
    w = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights))
    fill = Window.orderBy("fill", F.col("source").asc_nulls_last())
    earlier = fill.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    cap = F.col("source_size") * F.lit(float(max_copies))
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    level = F.max(F.when(F.col("fill") > F.col("level"), F.col("level"))).over(every)
    return (
        sizes.withColumns({"weight": w, "cap": cap})
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("level", left / weight_left)
        .withColumn("target", F.when(F.col("fill") <= F.col("level"), F.col("cap")).otherwise(F.least("cap", F.col("weight") * level)))
        .drop("weight", "cap", "fill", "level")
    )


def copies_taken(sized: DataFrame, weights=WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 7) -> DataFrame:
    """Adds ``source_size, target, copies`` to ``row, source, size, tie``.

    ``row`` may hold anything; ``tie`` orders documents of one size, and equal
    ``(size, tie)`` in a source must mean equal rows for reruns to agree.  A
    null source is a source of its own, the last by name.  Sources of size 0
    and empty tables give no copies.
    """
    bucket = ["source", "band", "slot"]
    rows = sized.withColumns(
        {"band": F.floor(F.log2(F.col("size") + 1.0) * BANDS).cast("int"), "slot": F.pmod(F.col("tie"), F.lit(SLOTS)).cast("int")}
    )
    counts = rows.groupBy(*[F.col(c).alias(f"in_{c}") for c in bucket]).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bucket_size"))
    in_source = Window.partitionBy("in_source")
    counts = counts.select(
        *[f"in_{c}" for c in bucket],
        F.sum("bucket_size").over(in_source).alias("source_size"),
        (F.sum("n").over(in_source.orderBy("in_band", "in_slot")) - F.col("n")).alias("before"),
    )
    sources = counts.groupBy(F.col("in_source").alias("source")).agg(F.max("source_size").alias("size"))
    targets = source_targets(sources.select("source", F.col("size").alias("source_size")), weights, max_copies).select(
        F.col("source").alias("of_source"), "target"
    )
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size").cast("double")), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce(F.col("source"), F.lit(""))), F.lit(1 << 20)) / float(1 << 20)
    passed = lambda rank: F.floor(rank * F.col("rate") + F.col("offset"))
    rank = F.col("before") + F.row_number().over(Window.partitionBy(*bucket).orderBy("size", "tie"))
    buckets = counts.join(targets, F.col("of_source").eqNullSafe(F.col("in_source"))).drop("of_source")
    return (
        rows.join(buckets, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("band") == F.col("in_band")) & (F.col("slot") == F.col("in_slot")))
        .withColumns({"rate": rate, "offset": offset})
        .withColumn("rank", rank)
        .withColumn("copies", F.least(passed(F.col("rank")) - passed(F.col("rank") - 1), F.ceil("rate")))
        .select("row", "source", "size", "source_size", "target", "copies")
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, with their own columns, each as often as it is taken."""
    sized = docs.select(
        F.struct("*").alias("row"), "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text", "lang").alias("tie")
    )
    return copies_taken(sized).select(F.explode(F.array_repeat(F.col("row"), F.col("copies").cast("int"))).alias("row")).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document: ``doc_id, size, source_size, target, taken, source, copies``.

    The word counts are stored once; ranking and sampling read only them.
    """
    docs = read_table(spark, data_dir, "documents")
    sized = docs.select(
        F.struct("doc_id").alias("row"), "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id").alias("tie")
    )
    return copies_taken(stored(sized, "word-counts")).select(
        F.col("row.doc_id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).cast("long").alias("taken"),
        "source",
        "copies",
    )

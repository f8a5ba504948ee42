"""Finding benchmark items inside training documents.

A document is contaminated by an item if it holds at least 80 % of the item's
five-word shingles, however long the document is around them.

Items are partitioned by size.  For each size class one number of MinHash values
is enough: an item of at most ``n`` shingles that has 80 % of them in a document
can miss no more than a fifth, so of its ``n - ceil(0.8 n) + 1`` smallest hashes
at least one is in the document.  Documents are searched for these sketches
only, whose size depends on the benchmark alone; the few pairs found are then
verified by exact containment.  Only built-in expressions are used.

Words are runs of letters and digits, lower-cased; in scripts written without
spaces each letter is a word.  An item with fewer words than a shingle is one run of
all its words, and a document that holds this run holds the item.  A single word
says little by itself: it counts only where it fills a whole line or sentence.  Null
texts and texts without words match nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from knit.llm.storage import stored
from knit.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
_BETWEEN_WORDS = r"[^\p{L}\p{N}]+"
_SENTENCE_END = r"[.!?\u2026\u3002\uFF01\uFF1F\r\n]+"
_SCRIPTS = "Han Hiragana Katakana Bopomofo Thai Lao Khmer Myanmar Yi Javanese Balinese".split()
# All of these lie above U+0E00; other letters fail this quick test, and their script is not looked up.
_UNSPACED = r"[\u0E00-\x{10FFFF}&&[" + "".join(rf"\p{{Is{script}}}" for script in _SCRIPTS) + "]]"


def word_hashes(text: Column) -> Column:
    spaced = F.regexp_replace(F.lower(text), _UNSPACED, " $0 ")
    return F.transform(F.array_remove(F.split(spaced, _BETWEEN_WORDS), ""), lambda w: F.xxhash64(w))


def _runs(hashes: Column, n: int) -> Column:
    runs = F.transform(F.sequence(F.lit(0), F.size(hashes) - n), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(n)]))
    return F.when(F.size(hashes) >= n, runs).otherwise(F.array().cast("array<bigint>"))


def _words_alone(text: Column) -> Column:
    """Hashes of the words that are a line or sentence by themselves."""
    sentences = F.transform(F.split(text, _SENTENCE_END), word_hashes)
    return F.transform(F.filter(sentences, lambda words: F.size(words) == 1), lambda words: F.xxhash64(F.get(words, F.lit(0))))


def shingles(text: Column, sizes: Iterable[int] = (SHINGLE_WORDS,)) -> Column:
    """Hashes of all runs of words of the text that have one of the ``sizes``; single words only where they stand alone."""
    # The words' hashes are bound to a name by a one-element array, so they are computed once.
    return F.get(F.transform(F.array(word_hashes(text)), lambda h: F.concat(*[_runs(h, n) if n > 1 else _words_alone(text) for n in sizes])), 0)


def text_key(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def item_sketches(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Adds ``size`` and ``in_sketch`` to ``item_key, shingle`` (distinct).

    Size classes double; the class's largest size sets the sketch's length.
    """
    by_item = Window.partitionBy("item_key")
    largest = F.pow(F.lit(2.0), F.ceil(F.log2("size")))
    length = largest - F.ceil(largest * containment - 1e-9) + 1
    return (
        items.withColumns({"size": F.count(F.lit(1)).over(by_item), "place": F.row_number().over(by_item.orderBy("shingle"))})
        .withColumn("in_sketch", F.col("place") <= length)
        .drop("place")
    )


def contaminated_texts(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``text_key, item_id, item_shingles, shared_shingles`` for each text that holds an item.

    Items are told apart by their texts, so ids may be null or stand for several items.
    """
    named = benchmark.select(text_key(F.col("text")).alias("item_key"), "item_id", "text")
    words = named.select("item_key", word_hashes(F.col("text")).alias("words")).withColumn("run", F.least(F.size("words"), F.lit(SHINGLE_WORDS)))
    shingled = F.coalesce(*[F.when(F.col("run") == n, _runs(F.col("words"), n)) for n in range(1, SHINGLE_WORDS + 1)])
    items = words.select("item_key", "run", F.explode(shingled).alias("shingle")).distinct()
    # Stored, so that Spark knows the sketches' size: small ones are broadcast, others joined by shuffle.
    sketched = stored(item_sketches(items, containment), "benchmark-shingles")
    # Documents are cut only into runs as long as the items have; these are few.
    sizes = sorted(row.run for row in sketched.select("run").distinct().collect()) or [SHINGLE_WORDS]
    texts = docs.select(text_key(F.col("text")).alias("text_key"), "text")
    hits = texts.select("text_key", F.explode(shingles(F.col("text"), sizes)).alias("shingle")).join(
        sketched.where("in_sketch").select("item_key", "shingle"), "shingle"
    )
    pairs = stored(hits.select("text_key", "item_key").distinct(), "benchmark-candidates")
    suspects = texts.join(pairs.select("text_key").distinct(), "text_key")
    found = suspects.select("text_key", F.explode(shingles(F.col("text"), sizes)).alias("shingle")).join(sketched, "shingle")
    return (
        found.join(pairs, ["text_key", "item_key"], "left_semi")
        .groupBy("text_key", "item_key")
        .agg(F.max("size").alias("item_shingles"), F.countDistinct("shingle").alias("shared_shingles"))
        .where(F.col("shared_shingles") >= F.col("item_shingles") * containment - 1e-9)
        .join(named.select("item_key", "item_id").distinct(), "item_key")
        .select("text_key", "item_id", "item_shingles", "shared_shingles")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items: ``doc_id, item_id, item_shingles, shared_shingles, containment``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = stored(contaminated_texts(docs, read_table(spark, data_dir, "benchmark")), "benchmark-leaks")
    return docs.select("doc_id", text_key(F.col("text")).alias("text_key")).join(found, "text_key").select(
        "doc_id", "item_id", "item_shingles", "shared_shingles", (F.col("shared_shingles") / F.col("item_shingles")).alias("containment")
    )


def documents_without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    found = stored(contaminated_texts(docs, benchmark), "benchmark-leaks").select(F.col("text_key").alias("leaked"))
    rows = docs.select(F.struct("*").alias("row"), text_key(F.col("text")).alias("text_key"))
    return rows.join(found, F.col("text_key") == F.col("leaked"), "left_anti").select("row.*")

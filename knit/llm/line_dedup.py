"""Deleting repeated runs of lines, found with a suffix array over line numbers.

The corpus is one sequence of lines for each document (lines without words are
skipped).  Prefix doubling ranks runs of 1, 2, 4, ... lines: the rank of a run of
``2k`` lines is the rank of the pair of its halves.  Runs that occur once are
left out at once, so only repeated text is ever ranked, and each round is a
grouped count and a join.

A repeated run counts from ``MIN_WORDS`` words on.  For each position the
shortest such run that starts there has a fixed number of lines, so two ranks
(its first and last ``2^k`` lines) tell which positions share it: the intervals
of the suffix array with that common prefix.  Of every interval the first copy
stays (by ``doc_id``, then position) and the later ones are deleted; neighbouring
deletions join up to the maximal repeated runs.

Rows that repeat in both id and text are one document.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from knit.llm.storage import stored
from knit.llm.textbytes import blocks, flat_bytes, prefix_sums, span_hashes, word_spans
from knit.sources.tables import read_table

#: Shortest repeated run, in words, that is deleted.
MIN_WORDS = 10

_NEWLINE = np.zeros(256, dtype=bool)
_NEWLINE[0x0A] = True

KEY = ["doc_id", "text_hash"]
_WHITE = " \t\n\v\f\r"


def _lines(min_words: int):
    """``place`` (among the lines with words), ``line`` (hash) and ``lines`` of the shortest run of enough words from there; null near the end."""

    def split(batches):
        for batch in blocks(batches, "text"):
            data, offsets = flat_bytes(batch.column("text"))
            starts, ends, _ = word_spans(data, offsets, _NEWLINE)
            words = word_spans(data, offsets)[0]
            counts = np.searchsorted(words, ends) - np.searchsorted(words, starts)
            starts, ends, counts = starts[counts > 0], ends[counts > 0], counts[counts > 0]
            first = np.searchsorted(starts, offsets)
            row = np.repeat(np.arange(len(batch)), np.diff(first))
            before = np.concatenate([[0], np.cumsum(counts)])
            last = np.searchsorted(before, before[:-1] + min_words)
            fits = last <= first[row + 1]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).take(pa.array(row)) for c in KEY),
                    pa.array((np.arange(len(row)) - first[row]).astype(np.int32)),
                    pa.array(span_hashes(prefix_sums(data), starts, ends).view(np.int64)),
                    pa.array((last - np.arange(len(row))).astype(np.int32), mask=~fits),
                ],
                [*KEY, "place", "line", "lines"],
            )

    return split


def _ranked(suffixes: DataFrame, key: list[str], bucket) -> DataFrame:
    """Replaces ``key`` by ``rank``: the same order, equal for equal keys; keys that occur once go.

    Ranks are made within buckets that keep the order of the first line, from
    one row for each repeated key.
    """
    repeated = suffixes.groupBy(*[F.col(k).alias(f"of_{k}") for k in key]).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    within = Window.partitionBy("bucket").orderBy(*[f"of_{k}" for k in key])
    ranks = repeated.withColumn("bucket", bucket(F.col(f"of_{key[0]}"))).select(
        *[f"of_{k}" for k in key], (F.shiftleft("bucket", 40) + F.row_number().over(within)).alias("place_in_order")
    )
    same = [F.col(k) == F.col(f"of_{k}") for k in key]
    return suffixes.join(ranks, same).select(*KEY, "place", "lines", F.col("place_in_order").alias("rank"))


def _beside(runs: DataFrame, suffixes: DataFrame, ahead: Column) -> DataFrame:
    """Adds ``other``: the rank of the same document's run that starts ``ahead`` lines further on."""
    further = suffixes.select(*[F.col(k).alias(f"of_{k}") for k in KEY], F.col("place").alias("at"), F.col("rank").alias("other"))
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in KEY]
    return runs.join(further, [*same, F.col("place") + ahead == F.col("at")]).select(*KEY, "place", "lines", "rank", "other")


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines to delete: ``doc_id, text_hash, spans`` (``start``, ``stop`` among the lines with words)."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    schema = StructType([texts.schema["doc_id"]]).add("text_hash", "long").add("place", "integer").add("line", "long").add("lines", "integer")
    lines = stored(texts.mapInArrow(_lines(min_words), schema), "lines")
    suffixes = stored(_ranked(lines, ["line"], lambda line: F.shiftright(line, 42)).distinct(), "runs-1")
    repeated, length = [], 1
    while length <= min_words:
        # Two runs of this length, which may overlap, cover a run of up to twice as many lines.
        covered = suffixes.where(F.col("lines").between(length, 2 * length - 1))
        repeated.append(_beside(covered, suffixes, F.col("lines") - length))
        pairs = _beside(suffixes, suffixes, F.lit(length))
        length *= 2
        if length <= min_words:
            suffixes = stored(_ranked(pairs, ["rank", "other"], lambda rank: F.shiftright(rank, 40)), f"runs-{length}")
    runs = reduce(DataFrame.unionByName, repeated)
    interval = ["lines", "rank", "other"]
    first = runs.groupBy(*[F.col(c).alias(f"of_{c}") for c in interval]).agg(F.min(F.struct(*KEY, "place")).alias("first"))
    # A copy that overlaps the first one loses only the lines beyond it.
    in_first = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & F.col("first.text_hash").eqNullSafe(F.col("text_hash"))
    start = F.when(in_first, F.greatest(F.col("place"), F.col("first.place") + F.col("lines"))).otherwise(F.col("place"))
    spans = runs.join(first, [F.col(c) == F.col(f"of_{c}") for c in interval]).select(
        *KEY, F.struct(start.alias("start"), (F.col("place") + F.col("lines")).alias("stop")).alias("span")
    )
    later = spans.where(F.col("span.stop") > F.col("span.start"))
    return later.groupBy(*KEY).agg(F.collect_set("span").alias("spans"))


def _cut(batches):
    """The text without the lines in ``spans``, the number of its lines with words, and those deleted."""
    for batch in blocks(batches, "text"):
        texts, lines, deleted, runs = [], [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            parts = (text or "").split("\n")
            with_words = [i for i, part in enumerate(parts) if part.strip(_WHITE)]
            gone = np.zeros(len(with_words) + 1, bool)
            for span in spans or ():
                gone[span["start"] : span["stop"]] = True
            if spans:
                dropped = {i for i, g in zip(with_words, gone) if g}
                text = "\n".join(part for i, part in enumerate(parts) if i not in dropped)
            texts.append(text)
            lines.append(len(with_words))
            deleted.append(int(gone.sum()))
            runs.append(int((gone[1:] < gone[:-1]).sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(texts, pa.string()), pa.array(lines, pa.int64()), pa.array(deleted, pa.int64()), pa.array(runs, pa.int64())],
            ["row", "text", "n_lines", "n_deleted", "n_runs"],
        )


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``row`` (the document's own columns), ``text`` without later copies, ``n_lines, n_deleted, n_runs``.

    A null text stays null.  Lines without words are never deleted or counted.
    """
    spans = stored(later_copies(docs, min_words), "repeated-lines").select(*[F.col(k).alias(f"of_{k}") for k in KEY], "spans")
    rows = docs.select(F.struct("*").alias("row"), "text", F.col("doc_id").alias("at_id"), F.xxhash64("text").alias("text_hash"))
    same = F.col("at_id").eqNullSafe(F.col("of_doc_id")) & (F.col("text_hash") == F.col("of_text_hash"))
    joined = rows.join(spans.hint("shuffle_hash"), same, "left").select("row", "text", "spans")
    schema = StructType([joined.schema["row"], joined.schema["text"]]).add("n_lines", "long").add("n_deleted", "long").add("n_runs", "long")
    return joined.mapInArrow(_cut, schema)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without repeated runs of lines: ``doc_id, n_lines, n_deleted, n_runs, text``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("row.doc_id", "n_lines", "n_deleted", "n_runs", "text")


def documents_without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with their own columns; ``text`` and ``n_chars`` are those of the text that is left.

    Documents of which no line with words is left are dropped; those that had none stay.
    """
    cut = without_repeated_lines(docs).where((F.col("n_deleted") == 0) | (F.col("n_deleted") < F.col("n_lines")))
    left = F.when(F.col("n_deleted") == 0, F.col("row.n_chars")).otherwise(F.char_length("text").cast("long"))
    new = {"text": F.col("text"), "n_chars": left}
    return cut.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])

"""Document fingerprints from mid-frequency terms (I-Match with randomised lexicons).

The lexicon holds the terms whose inverse document frequency lies in a chosen
band: words that are neither everywhere nor almost nowhere.  A document is its
sorted set of distinct lexicon terms.

Each draw splits the lexicon at random into subsets of a half, a quarter, an
eighth of its terms and so on, and for every subset the hash of all the
document's terms in it is kept.  Long documents still agree after an edit in the
small subsets, short ones in the large ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knit.llm.textbytes import blocks, member, mixed, word_hashes

#: Share of documents that a lexicon term appears in: from, to.  The lower end
#: bounds the lexicon: no more terms than a document has on average, divided by it.
BAND = (0.001, 0.2)
#: Random splits of the lexicon, and subsets in each: the last takes what the halves before it leave.
DRAWS, SUBSETS = 32, 10
#: Hex digits of a fingerprint: two for each subset, ``00`` if it holds no term of the text.
WIDTH = 2 * DRAWS * SUBSETS

_DRAW_CODES = np.random.default_rng(5).integers(0, 1 << 63, DRAWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def distinct_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct words in ascending order of their hashes, as ``row, term``."""
    words, first = word_hashes(column)
    row = np.repeat(np.arange(len(column)), np.diff(first))
    order = np.lexsort((words, row))
    row, words = row[order], words[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (row[1:] != row[:-1])
    return row[new], words[new]


def _merged(pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    terms, at = np.unique(np.concatenate([t for t, _ in pairs]), return_inverse=True)
    return terms, np.bincount(at, np.concatenate([n for _, n in pairs]), len(terms)).astype(np.int64)


def fit_lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> np.ndarray:
    """Ascending hashes of the terms in the band, from the document frequencies in all of ``text``.

    A first pass adds up the terms that reach half the band's lower end in a
    partition.  What the other partitions leave out is under that half, so each
    term of the band is found, and all that are found have half its frequency
    at least: their number is bounded.  A second pass counts them exactly.
    """
    spark, texts = docs.sparkSession, docs.select("text")
    low, high = band
    total = texts.count()

    def candidates(batches):
        found, rows = [], 0
        for batch in blocks(batches, "text"):
            found.append(np.unique(distinct_terms(batch.column("text"))[1], return_counts=True))
            rows += len(batch)
            if len(found) == 16:
                found = [_merged(found)]
        if found:
            terms, times = _merged(found)
            above = times - low * rows / 2
            yield pa.record_batch({"term": pa.array(terms[above >= 0].view(np.int64)), "above": pa.array(above[above >= 0])})

    possible = (
        texts.mapInArrow(candidates, "term long, above double")
        .groupBy("term")
        .agg(F.sum("above").alias("above"))
        .where(F.col("above") > low * total / 2 - 0.5)  # half a document for rounding
        .select("term")
        .toPandas()
    )
    shared = spark.sparkContext.broadcast(np.sort(possible["term"].to_numpy(np.int64).view(np.uint64)))

    def frequencies(batches):
        times = np.zeros(len(shared.value), np.int64)
        for batch in blocks(batches, "text"):
            terms = distinct_terms(batch.column("text"))[1]
            terms = terms[member(terms, shared.value)]
            times += np.bincount(np.searchsorted(shared.value, terms), minlength=len(times))
        seen = times > 0
        yield pa.record_batch({"term": pa.array(shared.value[seen].view(np.int64)), "times": pa.array(times[seen])})

    kept = (
        texts.mapInArrow(frequencies, "term long, times long")
        .groupBy("term")
        .agg(F.sum("times").alias("times"))
        .where(F.col("times").between(low * total, high * total))
        .select("term")
        .toPandas()
    )
    return np.sort(kept["term"].to_numpy(np.int64).view(np.uint64))


def fingerprints(column: pa.Array, lexicon: np.ndarray) -> pa.Array:
    """A hex string of ``WIDTH`` digits for each text.

    A text without lexicon terms is hashed by all its words; texts without words
    share one fingerprint.
    """
    row, terms = distinct_terms(column)
    chosen = member(terms, lexicon)
    without = np.bincount(row[chosen], minlength=len(column)) == 0
    chosen |= without[row]
    row, terms = row[chosen], terms[chosen]
    out = np.zeros((len(column), DRAWS, SUBSETS), np.uint8)
    content = terms * np.uint64(0xD6E8FEB86659FD93)
    for k, code in enumerate(_DRAW_CODES):
        # The number of leading zero bits of a random value: 0 for half of the terms, 1 for a quarter, ...
        zeros = 64 - np.frexp(mixed(terms ^ code).astype(np.float64))[1]
        sums = np.zeros(len(column) * SUBSETS, np.uint64)
        np.add.at(sums, row * SUBSETS + np.clip(zeros, 0, SUBSETS - 1), content)
        out[:, k] = np.where(sums > 0, mixed(sums) % np.uint64(255) + np.uint64(1), np.uint64(0)).reshape(-1, SUBSETS)
    digits = out.tobytes().hex()
    return pa.array([digits[i * WIDTH : (i + 1) * WIDTH] for i in range(len(column))], pa.string())


def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of draws in which both texts have the same terms of some subset, from 0 to 1.

    Two texts without words are alike (1); null if a fingerprint is null.
    """
    known = pc.and_(a.is_valid(), b.is_valid())
    x, y = (np.frombuffer(bytes.fromhex("".join(c.filter(known).to_pylist())), np.uint8).reshape(-1, DRAWS, SUBSETS) for c in (a, b))
    agreed = ((x == y) & (x > 0)).any(axis=2).mean(axis=1)
    wordless = ~(x.any(axis=(1, 2)) | y.any(axis=(1, 2)))
    known = known.to_numpy(zero_copy_only=False)
    out = np.zeros(len(a))
    out[known] = np.where(wordless, 1.0, agreed)
    return pa.array(out, mask=~known)


def fingerprinted(batches: Iterator[pa.RecordBatch], lexicon: np.ndarray, columns: dict[str, str]) -> Iterator[pa.RecordBatch]:
    """Batches with a fingerprint for each text column of ``columns`` (text to fingerprint) in place of the texts."""
    for batch in blocks(batches, next(iter(columns))):
        kept = [c for c in batch.schema.names if c not in columns]
        arrays = [batch.column(c) for c in kept] + [fingerprints(batch.column(c), lexicon) for c in columns]
        yield pa.RecordBatch.from_arrays(arrays, [*kept, *columns.values()])


def with_fingerprints(docs: DataFrame, lexicon: np.ndarray, columns: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint for each text column of ``columns`` (text to fingerprint) in place of the texts."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    schema = docs.drop(*columns).schema
    for name in columns.values():
        schema = schema.add(name, "string")
    return docs.mapInArrow(lambda batches: fingerprinted(batches, shared.value, columns), schema)

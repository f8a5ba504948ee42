"""Language identification from word frequencies with character n-gram backoff.

A known word scores by its log frequency in each language.  A word that no
language knows falls back to its character n-grams: the longest length at which
any of its n-grams is known decides, down to single characters.  A text's
language is the one with the highest sum of word scores.

Words are lower-cased runs of letters, held as 64-bit hashes.  The model keeps a
fixed number of words and n-grams for each language, so its size does not grow
with the corpus, and is sent to the executors whole.  It is fitted on a bounded,
hashed sample of the labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from knit.llm.textbytes import blocks, flat_bytes, prefix_sums, span_hashes, word_spans
from knit.sources.tables import read_table

#: At most about this many labelled documents of each language are learned from.
MAX_TRAINING_DOCS = 4000
#: Words, and n-grams of each length, that the model keeps for each language.
MAX_TERMS = 40_000
#: Length of the longest character n-gram.
LONGEST = 5
#: The evidence of a text counts as that of this many words at most, which keeps scores below certainty.
EVIDENCE_WORDS = 30
UNKNOWN = "und"

_NOT_IN_WORD = np.ones(256, dtype=bool)
_NOT_IN_WORD[ord("a") : ord("z") + 1] = False
_NOT_IN_WORD[0x80:] = False


@dataclass
class LanguageModel:
    """``terms[n]``: ascending hashes of n-grams of n characters (0: words); ``scores[n]``: a row of log frequencies for each."""

    languages: list[str]
    terms: list[np.ndarray]
    scores: list[np.ndarray]


def _words(column: pa.Array):
    data, offsets = flat_bytes(pc.utf8_lower(column))
    starts, ends, first = word_spans(data, offsets, _NOT_IN_WORD)
    sums = prefix_sums(data)
    return data, sums, starts, ends, first


def _ngrams(char_starts: np.ndarray, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, n: int):
    """Hashes of the words' n-grams of ``n`` characters, and the word that each belongs to."""
    first, last = np.searchsorted(char_starts, starts), np.searchsorted(char_starts, ends)
    counts = np.maximum(last - first - n + 1, 0)
    word = np.repeat(np.arange(len(starts)), counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + first[word]
    return span_hashes(sums, char_starts[at], char_starts[at + n]), word


def _char_starts(data: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))


def _count_terms(batches):
    """Counts of words and n-grams (``n``; 0: words) by language in labelled texts."""
    for batch in blocks(batches, "text"):
        for lang in pc.unique(batch.column("lang")).to_pylist():
            data, sums, starts, ends, _ = _words(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"))
            if not len(starts):
                continue
            chars = _char_starts(data)
            for n in range(LONGEST + 1):
                hashes = span_hashes(sums, starts, ends) if n == 0 else _ngrams(chars, sums, starts, ends, n)[0]
                terms, counts = np.unique(hashes, return_counts=True)
                yield pa.record_batch(
                    {
                        "lang": pa.array([lang] * len(terms), pa.string()),
                        "n": pa.array(np.full(len(terms), n, np.int32)),
                        "term": pa.array(terms.view(np.int64)),
                        "times": pa.array(counts.astype(np.int64)),
                    }
                )


def fit_language_model(labelled: DataFrame, max_docs: int = MAX_TRAINING_DOCS, max_terms: int = MAX_TERMS) -> LanguageModel:
    """Learns from the rows of ``doc_id, text, lang`` that have a text and a language.

    Where a language has more than ``max_docs`` documents, a sample by hash is
    taken.  Without any labelled text the model knows no language.
    """
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    shares = labelled.groupBy(F.col("lang").alias("of_lang")).agg((F.lit(float(max_docs)) / F.count(F.lit(1))).alias("share"))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1 << 20)) < F.col("share") * (1 << 20)
    # One row for each language, as many as the model holds: with these sent to the scan, only drawn texts leave it.
    sample = labelled.join(F.broadcast(shares), F.col("lang") == F.col("of_lang")).where(drawn).select("lang", "text")
    counts = (
        sample.mapInArrow(_count_terms, "lang string, n int, term long, times long").groupBy("lang", "n", "term").agg(F.sum("times").alias("times"))
    )
    within = Window.partitionBy("lang", "n")
    kept = (
        counts.withColumns(
            {"total": F.sum("times").over(within), "place": F.row_number().over(within.orderBy(F.col("times").desc(), "term"))}
        )
        .where(F.col("place") <= max_terms)
        .drop("place")
        .toArrow()
    )
    languages = sorted(pc.unique(kept["lang"]).to_pylist())
    of_lang = pc.index_in(kept["lang"], pa.array(languages, pa.string())).to_numpy().astype(np.int64)
    of_n, term, times, total = (kept[c].to_numpy() for c in ("n", "term", "times", "total"))
    terms, scores = [], []
    for n in range(LONGEST + 1):
        rows = of_n == n
        known, at = np.unique(term[rows].view(np.uint64), return_inverse=True)
        totals = np.ones(len(languages))
        totals[of_lang[rows]] = total[rows]
        table = np.tile(np.log(0.5 / (totals + 1)), (len(known), 1)).astype(np.float32)
        table[at, of_lang[rows]] = np.log((times[rows] + 0.5) / (totals[of_lang[rows]] + 1))
        terms.append(known)
        scores.append(table)
    return LanguageModel(languages, terms, scores)


def _look_up(hashes: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(terms):
        return np.zeros(len(hashes), int), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    return at, terms[at] == hashes


def word_scores(model: LanguageModel, data, sums, starts, ends) -> np.ndarray:
    """A row of language scores for each word; words without any known n-gram score 0 everywhere."""
    out = np.zeros((len(starts), len(model.languages)), np.float32)
    at, found = _look_up(span_hashes(sums, starts, ends), model.terms[0])
    out[found] = model.scores[0][at[found]]
    left, chars = np.flatnonzero(~found), _char_starts(data)
    for n in range(LONGEST, 0, -1):
        if not len(left):
            break
        hashes, word = _ngrams(chars, sums, starts[left], ends[left], n)
        at, found = _look_up(hashes, model.terms[n])
        hits = np.bincount(word[found], minlength=len(left))
        known = hits > 0
        for k in range(len(model.languages)):
            total = np.bincount(word[found], model.scores[n][at[found], k], minlength=len(left))
            out[left[known], k] = total[known] / hits[known]
        left = left[~known]
    return out


def predict_languages(model: LanguageModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The language and its probability for each text; ``und`` and 0 for null and for texts without letters."""
    lang, score = np.full(len(column), UNKNOWN, dtype=object), np.zeros(len(column))
    if not model.languages or not len(column):
        return lang, score
    data, sums, starts, ends, first = _words(column)
    _, example, which = np.unique(span_hashes(sums, starts, ends), return_index=True, return_inverse=True)
    by_word = word_scores(model, data, sums, starts[example], ends[example])
    totals = np.zeros((len(starts) + 1, len(model.languages)))
    np.cumsum(by_word[which], axis=0, out=totals[1:])
    words = np.diff(first)
    mean = (totals[first[1:]] - totals[first[:-1]]) / np.maximum(words, 1)[:, None]
    mean = (mean - mean.max(axis=1, keepdims=True)) * np.minimum(words, EVIDENCE_WORDS)[:, None]
    share = np.exp(mean)
    share /= share.sum(axis=1, keepdims=True)
    has_letter = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    best = share.argmax(axis=1)
    lang[has_letter] = np.array(model.languages, dtype=object)[best[has_letter]]
    score[has_letter] = share[np.arange(len(best)), best][has_letter]
    return lang, score


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to ``row, text`` and drops the text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch in blocks(batches, "text"):
            lang, score = predict_languages(shared.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(lang, pa.string()), pa.array(score)], ["row", "lang_pred", "score"])

    schema = StructType([docs.schema["row"]]).add("lang_pred", "string").add("score", "double")
    return docs.select("row", "text").mapInArrow(predict, schema)


def fold(doc_id: Column) -> Column:
    """Which of five folds a document is in; null for a null id."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four of five folds: ``doc_id, held_out, lang_pred, score``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(docs.where(fold(F.col("doc_id")) != 0))
    rows = docs.select(F.struct("doc_id").alias("row"), "text")
    return with_language(rows, model).select(
        "row.doc_id", F.coalesce(fold(F.col("row.doc_id")) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )


def documents_in_known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose text has letters, after a look at their language.

    A table without any labelled text teaches no language; then all rows stay.
    """
    model = fit_language_model(docs.select("doc_id", "text", "lang"))
    if not model.languages:
        return docs
    rows = with_language(docs.select(F.struct("*").alias("row"), "text"), model)
    return rows.where(F.col("lang_pred") != UNKNOWN).select("row.*")

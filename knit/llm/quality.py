"""Document quality by co-training a text view and a metadata view.

Two classifiers see different sides of a document: one its words and writing
style, the other its page metadata (source, language, length, layout).  In each
round both learn from their labelled documents, and each hands the unlabelled
documents it is sure of to the other as pseudo-labels.  Being sure is judged on
calibrated probabilities, so a view that knows little hands over little.  At the
end the calibrated views are combined, and all documents are scored.

The views are logistic regressions on hashed features.  They are fitted on the
features of a bounded sample by hash and sent to the executors; scoring reads
every text.  Rare labels are sampled at a higher rate, and the odds are then
corrected to those of all labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knit.llm.fingerprint import distinct_terms
from knit.llm.textbytes import blocks, flat_bytes, word_spans
from knit.sources.tables import read_table

#: Documents that are fitted on at most: labelled ones, and unlabelled ones for pseudo-labels.
MAX_LABELLED, MAX_UNLABELLED = 8000, 4000
#: Of each combination of labels at least so many documents are fitted on, or all if there are fewer.
MIN_ALIKE = 1000
ROUNDS = 2
#: A view is sure of a document whose calibrated probability is at least this far from 0 or 1.
SURE = 0.97
#: A document is kept if it is more likely good than not, and more likely harmless than toxic.
EVEN = 0.5
TARGETS = ("quality", "toxic")

#: Differences between the classes of up to so many standard errors are taken for chance.
CHANCE = 3.5

_BITS = 20


def _counts(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many positions each row marks."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])


_CAPITAL, _SYMBOL, _LINE_END = np.zeros((3, 256), dtype=bool)
_CAPITAL[ord("A") : ord("Z") + 1] = True
_SYMBOL[[c for c in range(0x21, 0x7F) if not chr(c).isalnum() and chr(c) not in ".,"]] = True
_LINE_END[0x0A] = True


@dataclass
class Features:
    """One view of some documents: a few numbers each, and ``row, bucket`` of what they have."""

    numbers: np.ndarray
    row: np.ndarray
    bucket: np.ndarray

    def rows(self, chosen: np.ndarray) -> Features:
        place = np.cumsum(chosen) - 1
        kept = chosen[self.row]
        return Features(self.numbers[chosen], place[self.row[kept]], self.bucket[kept])


def both_views(batch: pa.RecordBatch) -> dict[str, Features]:
    """The text view and the page view of ``text, source, lang``; null reads as empty."""
    data, offsets = flat_bytes(batch.column("text"))
    row, terms = distinct_terms(batch.column("text"))
    size = np.maximum(np.diff(offsets), 1)
    words = np.diff(word_spans(data, offsets)[2])
    distinct = np.bincount(row, minlength=len(batch))
    lines = _counts(_LINE_END[data], offsets) + 1
    style = [np.log1p(words), np.log1p(distinct), _counts(_CAPITAL[data], offsets) / size, _counts(_SYMBOL[data], offsets) / size, size / np.maximum(words, 1)]
    layout = [np.log1p(size), np.log1p(lines), np.log1p(size / lines)]
    names = pa.array([f"{s} {l}" for s, l in zip(batch.column("source").to_pylist(), batch.column("lang").to_pylist())], pa.string())
    page_row, page_terms = distinct_terms(names)
    bucket = lambda t: (t >> np.uint64(64 - _BITS)).astype(np.int64)
    return {
        "text": Features(np.stack(style, axis=1), row, bucket(terms)),
        "page": Features(np.stack(layout, axis=1), page_row, bucket(page_terms)),
    }


@dataclass
class View:
    """A logistic regression and its calibration."""

    middle: np.ndarray
    spread: np.ndarray
    on_numbers: np.ndarray
    on_buckets: np.ndarray
    calibration: np.ndarray

    def margin(self, x: Features) -> np.ndarray:
        """Calibrated log odds."""
        return self._raw(x) * self.calibration[0] + self.calibration[1]

    def _raw(self, x: Features) -> np.ndarray:
        return ((x.numbers - self.middle) / self.spread) @ self.on_numbers + np.bincount(x.row, self.on_buckets[x.bucket], len(x.numbers))


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def evidence(x: Features, y: np.ndarray) -> np.ndarray:
    """For each bucket, by how many standard errors its share of the documents differs between the classes, beyond ``CHANCE``."""
    good = np.bincount(x.bucket[y[x.row] == 1], minlength=1 << _BITS)
    bad = np.bincount(x.bucket[y[x.row] == 0], minlength=1 << _BITS)
    n_good, n_bad = (y == 1).sum(), (y == 0).sum()
    share = (good + bad) / len(y)
    error = np.sqrt(share * (1 - share) * (1 / n_good + 1 / n_bad)) + 1e-9
    z = (good / n_good - bad / n_bad) / error
    return np.sign(z) * np.maximum(np.abs(z) - CHANCE, 0)


def fit_view(x: Features, y: np.ndarray, steps: int = 100, rate: float = 0.2) -> View:
    """Full-gradient steps with a rate of its own for each weight.  What a document has counts by its evidence."""
    numbers = np.concatenate([(x.numbers - x.numbers.mean(0)) / (x.numbers.std(0) + 1e-9), np.ones((len(y), 1))], axis=1)
    weight = evidence(x, y)
    weight /= max(np.abs(weight).max(), 1e-9)
    used = weight[x.bucket] != 0
    (names, bucket), row = np.unique(x.bucket[used], return_inverse=True), x.row[used]
    value = weight[names][bucket]
    a, b = np.zeros(numbers.shape[1]), np.zeros(len(names))
    seen_a, seen_b = np.full_like(a, 1e-8), np.full_like(b, 1e-8)
    for _ in range(steps):
        miss = (_chance(numbers @ a + np.bincount(row, b[bucket] * value, len(y))) - y) / len(y)
        to_a, to_b = miss @ numbers, np.bincount(bucket, miss[row] * value, len(names))
        seen_a += to_a**2
        seen_b += to_b**2
        a -= rate * to_a / np.sqrt(seen_a)
        b -= rate * to_b / np.sqrt(seen_b)
    on_buckets = np.zeros(1 << _BITS, np.float32)
    on_buckets[names] = b * weight[names]
    return View(x.numbers.mean(0), x.numbers.std(0) + 1e-9, a[:-1], on_buckets, np.array([1.0, a[-1]]))


def _weigh(margins: np.ndarray, y: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic regression of ``y`` on a few columns and an intercept, by Newton steps with a weak pull to 0."""
    x = np.concatenate([margins, np.ones((len(y), 1))], axis=1)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _chance(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) + 0.1 * w)
    return w


@dataclass
class CoTrained:
    views: dict[str, View]
    weights: np.ndarray

    def probability(self, features: dict[str, Features]) -> np.ndarray:
        margins = np.stack([self.views[v].margin(features[v]) for v in self.views], axis=1)
        return _chance(margins @ self.weights[:-1] + self.weights[-1])


def co_train(features: dict[str, Features], y: np.ndarray, held_back: np.ndarray, rounds: int = ROUNDS, sure: float = SURE, weight: np.ndarray | None = None) -> CoTrained | None:
    """Fits both views on documents with labels ``y`` (NaN: none).

    Labelled documents in ``held_back`` only calibrate and combine the views.
    Pseudo-labels never replace labels.  ``weight`` is the number of documents that
    each one stands for; probabilities are those among all of them.  None if the labels do not hold both
    classes on either side.
    """
    known = np.where(held_back, np.nan, y)
    check = held_back & ~np.isnan(y)
    if len(np.unique(y[check])) < 2 or len(np.unique(known[~np.isnan(known)])) < 2:
        return None
    stands_for = np.ones(len(y)) if weight is None else weight
    odds = lambda chosen, w: np.log(w[chosen & (y == 1)].sum() / w[chosen & (y == 0)].sum())
    correction = odds(~np.isnan(y), stands_for) - odds(check, np.ones(len(y)))
    lessons = {v: known for v in features}
    for last in [False] * rounds + [True]:
        views = {}
        for v, x in features.items():
            taught = ~np.isnan(lessons[v])
            views[v] = fit_view(x.rows(taught), lessons[v][taught])
            scale, shift = _weigh(views[v].margin(x)[check, None], y[check])
            views[v].calibration = views[v].calibration * scale + [0, shift + correction]
        if last:
            margins = np.stack([views[v].margin(features[v])[check] for v in views], axis=1)
            return CoTrained(views, _weigh(margins, y[check]) + np.append(np.zeros(len(views)), correction))
        told = {v: _chance(views[v].margin(features[v])) for v in views}
        told = {v: np.where(p >= sure, 1.0, np.where(p <= 1 - sure, 0.0, np.nan)) for v, p in told.items()}
        free = np.isnan(y)
        lessons = {v: np.where(free, told[other], known) for v, other in (("text", "page"), ("page", "text"))}
    return None


def held_back_part(y: np.ndarray, place: np.ndarray) -> np.ndarray:
    """A quarter of the documents of each class by their hash, at least one of two; copies stay together."""
    held_back = np.zeros(len(y), bool)
    for value in np.unique(y[~np.isnan(y)]):
        alike = np.flatnonzero(y == value)
        held_back[alike] = np.unique(place[alike], return_inverse=True)[1] % 4 == 1
    return held_back


def training_sample(docs: DataFrame, labels: DataFrame, targets=TARGETS) -> DataFrame:
    """``text, source, lang, place, weight`` and the targets of a bounded sample by hash; one label for each document."""
    one = labels.groupBy("doc_id").agg(*[F.max(t).cast("double").alias(t) for t in targets]).where(F.coalesce(*targets).isNotNull())
    place = lambda salt: F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1 << 40))
    within = lambda share: place("sample") < share * (1 << 40)
    alike = one.groupBy(*targets).count().collect()
    n_labelled, n_docs = sum(row["count"] for row in alike), docs.count()
    share = F.lit(0.0)
    for row in alike:
        same = [F.col(t).eqNullSafe(F.lit(row[t]).cast("double")) for t in targets]
        share = F.when(reduce(Column.__and__, same), min(1.0, max(MAX_LABELLED / n_labelled, MIN_ALIKE / row["count"]))).otherwise(share)
    labelled = one.withColumn("share", share).where(within(F.col("share"))).select("doc_id", *targets, F.try_divide(F.lit(1.0), "share").alias("weight"))
    others = docs.select("doc_id").where(within(min(1.0, MAX_UNLABELLED / max(n_docs - n_labelled, 1)))).distinct().join(one, "doc_id", "left_anti")
    chosen = labelled.unionByName(others.withColumns({t: F.lit(None).cast("double") for t in targets} | {"weight": F.lit(1.0)}))
    rows = docs.where("text is not null").select("doc_id", "text", "source", "lang").join(F.broadcast(chosen), "doc_id")
    return rows.select("text", "source", "lang", *targets, place("part").alias("place"), "weight")


def fit_quality(docs: DataFrame, labels: DataFrame, targets=TARGETS) -> dict[str, CoTrained | None]:
    """A pair of co-trained views for each target."""

    def features(batches):
        for batch in blocks(batches, "text"):
            views = both_views(batch)
            columns = {}
            for v, x in views.items():
                ends = np.searchsorted(x.row, np.arange(len(batch) + 1)).astype(np.int32)
                columns[f"{v}_buckets"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(x.bucket.astype(np.int32)))
                columns[f"{v}_numbers"] = pa.array(list(x.numbers), pa.list_(pa.float64()))
            yield pa.record_batch(columns | {t: batch.column(t) for t in (*targets, "place", "weight")})

    kinds = [f"{v}_buckets array<int>, {v}_numbers array<double>" for v in ("text", "page")] + [f"{t} double" for t in targets]
    sample = training_sample(docs, labels, targets).mapInArrow(features, ", ".join([*kinds, "place long", "weight double"])).toArrow().combine_chunks()
    if not len(sample):
        return {t: None for t in targets}
    views = {}
    for v in ("text", "page"):
        buckets = sample[f"{v}_buckets"].combine_chunks()
        row = np.repeat(np.arange(len(sample)), buckets.value_lengths().to_numpy())
        views[v] = Features(np.array(sample[f"{v}_numbers"].to_pylist()), row, buckets.flatten().to_numpy().astype(np.int64))
    place, weight = sample["place"].to_numpy(), sample["weight"].to_numpy()
    labelled = {t: sample[t].to_numpy().astype(np.float64) for t in targets}
    return {t: co_train(views, y, held_back_part(y, place), weight=weight) for t, y in labelled.items()}


def score_documents(docs: DataFrame, models: dict[str, CoTrained | None]) -> DataFrame:
    """``doc_id`` and a probability for each target; null where its labels taught nothing."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def score(batches):
        for batch in blocks(batches, "text"):
            views = both_views(batch)
            scores = {t: pa.nulls(len(batch), pa.float64()) if m is None else pa.array(m.probability(views)) for t, m in shared.value.items()}
            yield pa.record_batch({"doc_id": batch.column("doc_id")} | scores)

    return docs.select("doc_id", "text", "source", "lang").mapInArrow(score, ", ".join(["doc_id long", *(f"{t} double" for t in models)]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of good quality and of toxic content, and whether to keep it."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_documents(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))
    good = F.coalesce(F.col("quality") >= EVEN, F.lit(True)) & F.coalesce(F.col("toxic") < EVEN, F.lit(True))
    return scores.withColumn("keep", good)

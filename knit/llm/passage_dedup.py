"""Removing passages of bytes that stand anywhere else in the corpus too.

Every byte covered by a string of ``LENGTH`` bytes that also starts elsewhere is
removed, in all places.  Strings never cross documents.

1. *Anchors.*  Each window of ``LENGTH`` bytes has an anchor: its sub-string of
   ``ANCHOR`` bytes with the smallest hash.  Equal windows have equal anchors at
   equal places, so all copies of a window meet under its anchor.  Neighbouring
   windows with one anchor travel as one segment, and only segments whose anchor
   occurs again travel at all.
2. *Interval expansion.*  The distinct segments that meet are joined, and their
   Burrows-Wheeler transform is searched breadth first: extending all intervals
   backward by a byte at a time gives the places in the suffix array where the
   common prefix has 0, 1, 2, ... bytes.  The search stops at ``LENGTH``; suffixes
   that are still together share a string of that length.

Where very many segments share an anchor, its windows are dealt out in bands by
the anchor's place in them, which is the same in equal windows.  All windows of a
band hold the same core of ``LENGTH - BAND + 1`` bytes, so only segments with
equal cores need to meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knit.llm.storage import stored
from knit.llm.textbytes import blocks, flat_bytes, prefix_sums, span_hashes
from knit.sources.tables import read_table

#: Bytes of the shortest repeated string that is removed, and of the sub-strings that windows are sorted by.
LENGTH, ANCHOR = 200, 48
#: Distinct bytes that are searched together.
SEARCH_BYTES = 1 << 20
#: Segments of one anchor from which on they are dealt out in bands, and the places of the anchor in a band.
SEGMENTS, BAND = 20_000, 20

_WINDOW = LENGTH - ANCHOR + 1
#: Never part of a UTF-8 text; stands behind each segment.
_END = b"\xff"


def window_anchors(data: np.ndarray, offsets: np.ndarray):
    """``row, start, windows, at, anchor`` of each run of windows with the same anchor; positions are within the row."""
    if len(data) < LENGTH:
        return (np.zeros(0, int),) * 4 + (np.zeros(0, np.uint64),)
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = span_hashes(prefix_sums(data), at, at + ANCHOR)
    place = np.uint64((1 << max(24, len(data).bit_length())) - 1)
    least, width = (hashes & ~place) | at.astype(np.uint64), 1
    while width < _WINDOW:
        step = min(width, _WINDOW - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    least = (least & place).astype(np.int64)
    inside = np.ones(len(least) + LENGTH, bool)
    # Windows that start in a row's last bytes would reach into the next row.
    for edge in offsets[1:-1]:
        inside[max(edge - LENGTH + 1, 0) : edge] = False
    inside = inside[: len(least)]
    new = np.append(True, (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]))
    start = np.flatnonzero(new)
    count = np.diff(np.append(start, len(least)))
    start, count = start[inside[start]], count[inside[start]]
    row = np.searchsorted(offsets, start, side="right") - 1
    return row, start - offsets[row], count, least[start] - offsets[row], hashes[least[start]]


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions in order of their next ``depth`` bytes at least (prefix doubling; ties by position)."""
    n, length = len(text), 8
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k : k + n]
    while True:
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1]))
        if length >= depth or rank[order[-1]] == n:
            return order
        further = np.zeros(n, np.uint64)
        further[: max(n - length, 0)] = rank[length:]
        key = (rank << np.uint64(32)) | further
        length *= 2


def prefix_borders(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Marks the places of ``order`` whose common prefix with the place before is shorter than ``length``."""
    n = len(text)
    before = text[order - 1]
    by_byte = np.argsort(before, kind="stable")
    to = np.empty(n, np.int64)
    to[by_byte] = np.arange(n)  # where the suffix that is one byte longer stands
    same = before[by_byte][1:] == before[by_byte][:-1]
    next_same, last_same = np.full(n, n), np.full(n, -1)
    next_same[by_byte[:-1][same]] = by_byte[1:][same]
    last_same[by_byte[1:][same]] = by_byte[:-1][same]
    border = np.zeros(n + 1, bool)
    border[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        if not len(low):
            break
        sizes = high - low
        place = np.arange(sizes.sum()) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)
        # Of each byte before an interval, the first and the last place bound the interval of the longer string.
        first = np.sort(to[place[last_same[place] < np.repeat(low, sizes)]])
        last = np.sort(to[place[next_same[place] >= np.repeat(high, sizes)]]) + 1
        new = ~border[last]
        low, high = first[new], last[new]
        border[high] = True
    return border[:n]


def repeated_windows(segments: list[bytes], copies: np.ndarray) -> list[np.ndarray]:
    """For each distinct segment, which of its windows occur more than once in all segments and their copies."""
    sizes = np.array([len(s) + 1 for s in segments])
    text = np.frombuffer(_END.join(segments) + _END, np.uint8)
    order = suffix_order(text, LENGTH)
    group = np.cumsum(prefix_borders(text, order, LENGTH))
    begin = np.cumsum(sizes) - sizes
    segment = np.repeat(np.arange(len(sizes)), sizes)
    starts_window = np.arange(len(text)) - begin[segment] <= sizes[segment] - 1 - LENGTH
    weight = np.where(starts_window, copies[segment], 0)[order]
    repeated = np.zeros(len(text), bool)
    repeated[order] = (np.bincount(group, weight)[group] > 1) & (weight > 0)
    return [repeated[b : b + s - LENGTH] for b, s in zip(begin, sizes)]


def _search(batches):
    """Repeated stretches of each segment; rows come in order of core."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])
    waiting: list[tuple[bytes, list]] = []  # distinct segments of cores with several
    size, core, met = 0, None, {}

    def stretches(members, windows):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], windows.astype(np.int8), [0]])))
        for doc_id, text_hash, start in members:
            for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
                yield {"doc_id": doc_id, "text_hash": text_hash, "start": start + a, "stop": start + b - 1 + LENGTH}

    def settle(rows):
        """Of one segment alone, all windows occur once for each copy; several are kept for the search."""
        nonlocal size
        if len(met) == 1:
            (segment, members), = met.items()
            if len(members) > 1:
                rows.extend(stretches(members, np.ones(len(segment) - LENGTH + 1, bool)))
        elif met:
            waiting.extend(met.items())
            size += sum(map(len, met))

    def search(rows):
        for (_, members), windows in zip(waiting, repeated_windows([s for s, _ in waiting], np.array([len(m) for _, m in waiting]))):
            rows.extend(stretches(members, windows))
        waiting.clear()

    for batch in blocks(batches, "segment", SEARCH_BYTES):
        rows = []
        columns = [batch.column(c).to_pylist() for c in ("core", "segment", "doc_id", "text_hash", "start")]
        for of_core, segment, doc_id, text_hash, start in zip(*columns):
            if of_core != core:
                settle(rows)
                core, met = of_core, {}
                if size >= SEARCH_BYTES:
                    search(rows)
                    size = 0
            met.setdefault(segment, []).append((doc_id, text_hash, start))
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)
    rows = []
    settle(rows)
    if waiting:
        search(rows)
    yield pa.RecordBatch.from_pylist(rows, schema)


def _anchors(batches):
    for batch in blocks(batches, "text"):
        row, start, count, at, anchor = window_anchors(*flat_bytes(batch.column("text")))
        row = pa.array(row)
        numbers = [pa.array(x.astype(np.int32)) for x in (start, count, at)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(row), batch.column("text_hash").take(row), *numbers, pa.array(anchor.view(np.int64))],
            ["doc_id", "text_hash", "start", "windows", "at", "anchor"],
        )


def _cut(batches):
    for batch in blocks(batches, "text"):
        kept, removed = [], []
        for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist()):
            text, joined = text or b"", []
            for span in sorted(spans or (), key=lambda s: s["start"]):
                if joined and span["start"] <= joined[-1]["stop"]:
                    joined[-1]["stop"] = max(joined[-1]["stop"], span["stop"])
                else:
                    joined.append(dict(span))
            edges = [0, *(e for s in joined for e in (s["start"], s["stop"])), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append(joined)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(removed, _SPANS)], ["doc_id", "kept", "removed"])


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (bytes, which may break characters) and ``removed`` (byte ranges) of each row of ``doc_id, text``.

    Null and empty texts keep nothing and lose nothing.  Repeated rows are copies of each other.
    """
    # Both joins below read the same columns, so one shuffle of the texts serves both.
    texts = docs.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.xxhash64("doc_id", "text").alias("text_hash"), "text")
    anchors = texts.mapInArrow(_anchors, "doc_id long, text_hash long, start int, windows int, at int, anchor long")
    times = anchors.groupBy(F.col("anchor").alias("of_anchor")).agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    # Read from files, the counts are shuffled by themselves, and Spark can split the join's frequent anchors.
    times = stored(times, "anchor-counts")
    width = F.when(F.col("times") > SEGMENTS, BAND).otherwise(_WINDOW)
    again = (
        anchors.join(times, F.col("anchor") == F.col("of_anchor"))
        .select(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash"), "start", "windows", "at", width.alias("width"))
        .repartition("of_id", "of_hash")
        .distinct()
    )
    same = (F.col("doc_id") == F.col("of_id")) & (F.col("text_hash") == F.col("of_hash"))
    # Windows of a band have the anchor at an offset from ``width * band`` on, before ``width * (band + 1)``.
    last = F.col("at") - F.col("start")
    bands = F.sequence(F.floor((last - F.col("windows") + 1) / F.col("width")), F.floor(last / F.col("width")))
    lowest = (F.col("width") * F.col("band")).cast("int")
    begin = F.greatest(F.col("start"), F.col("at") - lowest - F.col("width") + 1)
    end = F.least(F.col("start") + F.col("windows"), F.col("at") - lowest + 1)
    data = F.col("text").cast("binary")
    segments = (
        texts.join(again.withColumn("band", F.explode(bands)), same)
        .select(
            F.xxhash64("band", "width", F.substring(data, F.col("at") - lowest + 1, F.lit(LENGTH + 1) - F.col("width"))).alias("core"),
            "doc_id", "text_hash", begin.alias("start"), F.substring(data, begin + 1, end - begin - 1 + LENGTH).alias("segment"),
        )
    )
    found = segments.repartition("core").sortWithinPartitions("core").mapInArrow(_search, "doc_id long, text_hash long, start int, stop int")
    spans = found.groupBy(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash")).agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    # A null id adds nothing to the hash.
    doc_id = F.when(F.col("text_hash") != F.xxhash64("text"), F.col("doc_id")).alias("doc_id")
    return texts.join(spans, same, "left").select(doc_id, "text", "spans").mapInArrow(
        _cut, "doc_id long, kept binary, removed array<struct<start: int, stop: int>>"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.stop - s.start)
    return without_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.length("kept") + lost).cast("long").alias("n_bytes"),
        lost.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

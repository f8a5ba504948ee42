"""How the sources of each language differ in their words, counted in two passes over the texts.

1. *Frequency filter.*  The first pass counts, exactly, in how many documents of
   its language each term occurs; terms in ``MIN_DOCS`` and more are kept.
2. *Perfect hashes.*  The kept terms of a language are dealt into shards.  Every
   shard gets a minimal perfect hash (Limasset et al., SEA 2017), which sends
   each of its terms to a slot of its own, and holds the terms by slot.
3. *Recount.*  The hashes are broadcast, ``PASS_TERMS`` terms at a time; a larger
   vocabulary takes more passes.  A term found at its own slot counts there, in
   one dense array of slots for each source.
4. *Comparison.*  Blocks of slots are compared source by source; only sums and
   the leading terms leave a block.

A term is a run of A-Z (read as a-z), a-z and characters beyond ASCII.  A null
text, language or source reads as an empty one, so documents without a text, or
without terms, still make their source appear.  A language whose terms are all
rare has no kept terms: its sources differ by 0.  Repeated rows count each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from knit.llm.storage import stored
from knit.llm.textbytes import blocks, flat_bytes, mixed, prefix_sums, span_hashes, word_spans
from knit.sources.tables import read_table

MIN_DOCS, TOP = 10, 10
#: Terms of one perfect hash, and of all that are broadcast at a time.
SHARD_TERMS, PASS_TERMS = 1 << 16, 1 << 22
#: Slots that are compared at a time.
BLOCK_SLOTS = 1 << 12
#: Bytes of text that are counted at a time, and of dense slots a task holds before it passes them on.
TEXT_BYTES, SLOT_BYTES = 1 << 22, 1 << 26

_BETWEEN = np.zeros(256, bool)
_BETWEEN[[*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def distinct_terms(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct terms of all rows, and for every occurrence its term's number and its row."""
    data, offsets = flat_bytes(column)
    starts, ends, first = word_spans(data, offsets, _BETWEEN)
    places = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=places[1:])
    letters = _LOWER[data[~_BETWEEN[data]]]
    every = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(letters)])
    coded = every.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.repeat(np.arange(len(column)), np.diff(first))


def term_codes(terms: pa.Array) -> np.ndarray:
    """A 64-bit hash of each term."""
    data, offsets = flat_bytes(terms)
    return span_hashes(prefix_sums(data), offsets[:-1], offsets[1:])


class PerfectHash:
    """Sends each of ``codes`` to its own slot; a term's slot counts only if ``terms`` holds that term there.

    Level by level, codes that fall on a place of their own take it and the rest
    try the next level.  A slot is the number of taken places before its own.
    """

    def __init__(self, terms: pa.Array):
        codes = term_codes(terms)
        left, ordered, self.levels, done = np.arange(len(codes)), [], [], 0
        # Terms with equal codes never part; what is left after many levels is found by its text.
        while len(left) and len(self.levels) < 64:
            size = len(left) * 3 // 2 + 64
            at = self._places(codes[left], len(self.levels), size)
            alone = np.bincount(at, minlength=size)[at] == 1
            taken = np.zeros((size + 63) // 64 * 64, bool)
            taken[at[alone]] = True
            words = np.packbits(taken, bitorder="little").view(np.uint64)
            before = done + np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((size, words, before[:-1]))
            ordered.append(left[alone][np.argsort(at[alone])])
            left, done = left[~alone], int(before[-1])
        self.hashed = done
        self.terms = terms.take(pa.array(np.concatenate([*ordered, left]).astype(np.int64)))

    @staticmethod
    def _places(codes: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(codes + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    def slots(self, terms: pa.Array, codes: np.ndarray) -> np.ndarray:
        """The slot of each term, or -1 for terms that have none."""
        slots, open_ = np.full(len(codes), -1), np.arange(len(codes))
        for level, (size, words, before) in enumerate(self.levels):
            at = self._places(codes[open_], level, size)
            word, bit = words[at >> 6], (at & 63).astype(np.uint64)
            taken = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            slots[open_[taken]] = (before[at >> 6] + below)[taken]
            open_ = open_[~taken]
        found = np.flatnonzero(slots >= 0)
        same = pc.equal(self.terms.take(pa.array(slots[found])), terms.take(pa.array(found))).to_numpy(zero_copy_only=False)
        slots[found[~same]] = -1
        if self.hashed < len(self.terms):
            rest = pc.index_in(terms, value_set=self.terms.slice(self.hashed)).fill_null(-1).to_numpy()
            slots = np.where(rest >= 0, rest + self.hashed, slots)
        return slots


def _documents_with(batches):
    """``lang, term, docs`` of the documents of a block."""
    for batch in blocks(batches, "text", TEXT_BYTES):
        terms, code, row = distinct_terms(batch.column("text"))
        if len(terms):
            langs = batch.column("lang").dictionary_encode()
            once = np.unique(row * len(terms) + code)
            pairs, docs = np.unique(langs.indices.to_numpy()[once // len(terms)] * len(terms) + once % len(terms), return_counts=True)
            yield pa.record_batch(
                {
                    "lang": langs.dictionary.take(pa.array(pairs // len(terms))),
                    "term": terms.take(pa.array(pairs % len(terms))).cast(pa.large_string()).cast(pa.string()),
                    "docs": docs.astype(np.int64),
                }
            )


def frequent_terms(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``lang, term``: the terms in at least ``min_docs`` documents of their language."""
    counts = docs.select("text", "lang").mapInArrow(_documents_with, "lang string, term string, docs long")
    return counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).select("lang", "term")


def _shards(kept: DataFrame, parts: int) -> DataFrame:
    """``lang, part, slot, term``: each language's terms in ``parts`` perfect hashes, by slot."""

    def dealt(batches):
        for batch in batches:
            codes = term_codes(batch.column("term"))
            yield pa.record_batch({**{c: batch.column(c) for c in ("lang", "term")}, "part": (codes % np.uint64(parts)).astype(np.int32)})

    def hashed(table: pa.Table) -> pa.Table:
        terms = PerfectHash(table.column("term").combine_chunks().cast(pa.large_binary())).terms
        slots = np.arange(len(terms), dtype=np.int32)
        return pa.table({"lang": table.column("lang"), "part": table.column("part"), "slot": slots, "term": terms.cast(pa.large_string()).cast(pa.string())})

    with_parts = kept.mapInArrow(dealt, "lang string, term string, part int")
    return with_parts.groupBy("lang", "part").applyInArrow(hashed, "lang string, part int, slot int, term string")


def _recounted(docs: DataFrame, shards: DataFrame, parts: int, passes: int) -> DataFrame:
    """``lang, source, part, slot, n``: how often each source has each kept term, where it has it."""
    spark, counted, most = docs.sparkSession, [], SLOT_BYTES
    for turn in range(passes):
        # At most about PASS_TERMS rows.
        rows = shards.where(F.col("part") % passes == turn).select("lang", "part", "term").toArrow()
        hashes = {}
        for (lang, part), at in _groups(rows):
            hashes.setdefault(lang, {})[part] = PerfectHash(rows.column("term").take(pa.array(at)).combine_chunks().cast(pa.large_binary()))
        shared = spark.sparkContext.broadcast(hashes)

        def recount(batches, shared=shared):
            slots, held = {}, 0
            for batch in blocks(batches, "text", TEXT_BYTES):
                terms, code, row = distinct_terms(batch.column("text"))
                if not len(terms):
                    continue
                codes = term_codes(terms)
                part_of = (codes % np.uint64(parts)).astype(np.int64)
                langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
                lang_of, width = langs.indices.to_numpy().astype(np.int64), len(sources.dictionary)
                group = (lang_of * width + sources.indices.to_numpy())[row]
                pairs, counts = np.unique(group * len(terms) + code, return_counts=True)
                group, code = pairs // len(terms), pairs % len(terms)
                for number, lang in enumerate(langs.dictionary.to_pylist()):
                    of_lang = group // width == number
                    for part, hashed in shared.value.get(lang, {}).items():
                        at = np.flatnonzero(of_lang & (part_of[code] == part))
                        wanted, back = np.unique(code[at], return_inverse=True)
                        slot = hashed.slots(terms.take(pa.array(wanted)), codes[wanted])[back]
                        at, slot = at[slot >= 0], slot[slot >= 0]
                        for source in np.unique(group[at]):
                            key = (lang, sources.dictionary[int(source % width)].as_py(), part)
                            if key not in slots:
                                slots[key] = np.zeros(len(hashed.terms), np.int64)
                                held += slots[key].nbytes
                            mine = group[at] == source
                            slots[key][slot[mine]] += counts[at[mine]]
                if held > most:
                    yield from _filled(slots)
                    slots, held = {}, 0
            yield from _filled(slots)

        counts = docs.select("text", "lang", "source").mapInArrow(recount, "lang string, source string, part int, slot int, n long")
        counted.append(stored(counts.groupBy("lang", "source", "part", "slot").agg(F.sum("n").alias("n")), "term-counts"))
        shared.destroy()
    all_counts = counted[0]
    for more in counted[1:]:
        all_counts = all_counts.unionByName(more)
    return all_counts


def _groups(rows: pa.Table):
    """``(lang, part), positions`` of the rows of each shard, in order."""
    langs = rows.column("lang").combine_chunks().dictionary_encode()
    part = rows.column("part").to_numpy().astype(np.int64)
    key = langs.indices.to_numpy() * (part.max(initial=0) + 1) + part
    order = np.argsort(key, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(key[order])) + 1):
        if len(at):
            yield (langs[int(at[0])].as_py(), int(part[at[0]])), at


def _filled(slots: dict):
    for (lang, source, part), counts in slots.items():
        at = np.flatnonzero(counts)
        same = np.zeros(len(at), np.int32)
        named = {"lang": pa.array([lang]).take(pa.array(same)), "source": pa.array([source]).take(pa.array(same))}
        yield pa.record_batch({**named, "part": same + np.int32(part), "slot": at.astype(np.int32), "n": counts[at]})


def billionths(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * counts / totals)`` by long division, exact for totals below 9 * 10**15."""
    whole, rest = np.divmod(counts, totals)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + digit
    return whole + 1


def _compared(table: pa.Table, width: int) -> pa.Table:
    """Compares the sources of a language over one block of ``width`` slots: sums for pairs, and each source's leading terms."""
    lang, part, block = (table.column(c)[0].as_py() for c in ("lang", "part", "block"))
    sources = table.column("source").to_pylist()
    counts = np.zeros((len(sources), width), np.int64)
    for row, found in enumerate(table.column("found").to_pylist()):
        for one in found or ():
            counts[row, one["slot"] - block * width] = one["n"]
    used = np.flatnonzero(counts.sum(0))
    counts = counts[:, used]
    vocabulary, total, of_lang = (table.column(c).to_numpy() for c in ("vocabulary", "total", "lang_total"))
    own = billionths(counts + 2, (total + 2 * vocabulary)[:, None])
    common = billionths(counts.sum(0) + 2, of_lang[0] + 2 * vocabulary[0])

    def apart(p, q):
        return (p - q) ** 2 // (p + q)

    out = {"source": [], "other": [], "slot": [], "value": []}
    for row, source in enumerate(sources):
        out["source"] += [source] * (row + 1)
        out["other"] += sources[: row + 1]
        out["slot"] += [None] * (row + 1)
        out["value"] += apart(own[: row + 1], own[row]).sum(1).tolist()
        ahead = np.flatnonzero((counts[row] > 0) & (own[row] > common))
        lead = apart(own[row, ahead], common[ahead])
        if len(ahead) > TOP:
            # Equal values stay: their terms decide.
            leading = lead >= np.partition(lead, -TOP)[-TOP]
            ahead, lead = ahead[leading], lead[leading]
        out["source"] += [source] * len(ahead)
        out["other"] += [None] * len(ahead)
        out["slot"] += (used[ahead] + block * width).tolist()
        out["value"] += lead.tolist()
    rows = len(out["source"])
    types = {"source": pa.string(), "other": pa.string(), "slot": pa.int32(), "value": pa.int64()}
    return pa.table({"lang": pa.array([lang] * rows, pa.string()), "part": pa.array([part] * rows, pa.int32()), **{c: pa.array(out[c], t) for c, t in types.items()}})


def source_divergence(documents: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``lang, source, part, item, value, rank``.

    Part ``pair`` compares a source with every other one of its language, the
    most different first.  Part ``term`` lists the terms that a source uses most
    beyond its language, ten at most.  Equal values are in order of the item.
    """
    docs = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    kept = stored(frequent_terms(docs, min_docs), "frequent-terms")
    terms = kept.count()
    parts, passes = terms // SHARD_TERMS + 1, terms // PASS_TERMS + 1
    shards = stored(_shards(kept, parts), "term-slots")
    counts = _recounted(docs, shards, parts, passes)

    vocabulary = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(vocabulary, "lang", "left")
    groups = groups.select("lang", "source", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "vocabulary")))
    groups = stored(groups, "term-sources")
    groups = groups.join(groups.groupBy("lang").agg(F.sum("total").alias("lang_total")), "lang")

    width = BLOCK_SLOTS
    block = F.floor(F.col("slot") / width).cast("int").alias("block")
    every = shards.select("lang", "part", block).distinct().join(groups, "lang")
    found = counts.groupBy("lang", "part", block, "source").agg(F.collect_list(F.struct("slot", "n")).alias("found"))
    compared = every.join(found, ["lang", "part", "block", "source"], "left").groupBy("lang", "part", "block")
    compared = stored(compared.applyInArrow(lambda table: _compared(table, width), "lang string, part int, source string, other string, slot int, value long"), "term-blocks")

    either = F.inline(F.array(F.struct("source", "other", "value"), F.struct(F.col("other").alias("source"), F.col("source").alias("other"), "value")))
    sums = compared.where("slot is null and source <> other").select("lang", either)
    sums = sums.groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    named = groups.select("lang", "source")
    pairs = named.join(named.withColumnRenamed("source", "item"), "lang").where("source <> item").join(sums, ["lang", "source", "item"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(order))

    leading = compared.where("slot is not null").join(shards, ["lang", "part", "slot"])
    leading = leading.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    leading = leading.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
    return pairs.unionByName(leading)


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of ``documents`` differ within each language."""
    return source_divergence(read_table(spark, data_dir, "documents"))

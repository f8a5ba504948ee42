"""Near-duplicate groups by a prefix-tree join of n-gram sets.

Two documents link when their sets of word n-grams have a Jaccard similarity of
at least ``share`` percent; a group is what links connect.

1. *Blocks.*  Sets that link differ in a bounded number of n-grams.  Dealt into
   more parts than that by hash, several parts are the same in both.  In one order
   for all parts, those with the most rare n-grams first, the leading parts of
   two such sets always have one in common (Chaudhuri et al., ICDE 2006).  Their
   hashes are keys, and sets with a common key land in one block.  Which n-grams
   are frequent decides only how large blocks get, never which links are found.
2. *Prefix tree.*  The sets of a block are ordered alike, most frequent n-grams
   first, and stored in a tree, where sets with the same beginning share nodes.
   Each set walks the tree level by level, adding up overlaps once for all sets
   below a node.  A subtree is left out when what remains of its lengths, or of
   the set itself, can't reach the similarity any more.
3. *Groups.*  Only links that join two groups are kept; they are connected to
   components.

Documents with equal sets are one vertex, so copies cost nothing.  A block that
is too large for a task is cut into chunks, and every pair of chunks is a task.

A word is a run of characters other than ASCII white space, with A-Z read as
a-z.  A text of fewer words than an n-gram is one n-gram by itself.  Null texts
and texts without words have an empty set and link with nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from knit.llm.storage import stored
from knit.llm.textbytes import blocks, member, mixed, word_hashes
from knit.operators.structure import component_labels
from knit.sources.tables import read_table

WORDS, SHARE = 5, 80
#: n-grams of a block that are worked on in one task.
CHUNK = 1_000_000
#: n-grams that a task counts at a time, and how often it must have seen one to report it; frequent n-grams in the end.
COUNTED, OFTEN, FREQUENT = 1 << 18, 8, 200_000

_STEP = np.uint64(0x9FB21C651E98DF25)


def ngram_sets(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each row in order of row and hash, and each row's first (plus the total)."""
    words, first = word_hashes(column)
    counts = np.diff(first)
    row = np.repeat(np.arange(len(column)), counts)
    place = np.arange(len(words)) - first[row]
    size = np.minimum(counts[row], n)
    start = place + size <= counts[row]
    at, row, size = np.flatnonzero(start), row[start], size[start]
    grams = np.zeros(len(at), np.uint64)
    for k in range(n):
        more = size > k
        grams[more] = mixed(grams[more] * _STEP + words[at[more] + k] + np.uint64(k + 1))
    order = np.lexsort((grams, row))
    row, grams = row[order], grams[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (grams[1:] != grams[:-1])
    return grams[new], np.searchsorted(row[new], np.arange(len(column) + 1))


def set_hashes(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each set, the same for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(grams * _STEP))])
    return mixed(sums[first[1:]] - sums[first[:-1]])


class FrequentGrams:
    """Counts of the most frequent n-grams in bounded memory, each too low by at most 1 / ``COUNTED`` of all n-grams seen."""

    def __init__(self):
        self.grams, self.counts, self.waiting = np.zeros(0, np.uint64), np.zeros(0, np.int64), []

    def add(self, grams: np.ndarray) -> None:
        self.waiting.append(grams)
        if sum(map(len, self.waiting)) > 4 * COUNTED:
            self.merge()

    def merge(self) -> None:
        """Adds what waits to the counts (Misra and Gries's summary, merged as by Agarwal et al., PODS 2012)."""
        new, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.waiting]), return_counts=True)
        every, back = np.unique(np.concatenate([self.grams, new]), return_inverse=True)
        counts = np.bincount(back, np.concatenate([self.counts, times]), len(every)).astype(np.int64)
        if len(every) > COUNTED:
            counts -= np.partition(counts, -COUNTED - 1)[-COUNTED - 1]
        self.grams, self.counts, self.waiting = every[counts > 0], counts[counts > 0], []


def size_classes(largest: int) -> np.ndarray:
    """First sizes of classes so wide that similar sets lie in one class or in neighbouring ones."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(max(edges[-1] + 1, edges[-1] * 3 // 2))
    return np.array(edges)


def block_keys(grams: np.ndarray, first: np.ndarray, share: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``row, key``: sets of at least ``share`` percent similarity have a key in common.

    With sizes a and b such sets differ in at most ``(1-s)/(1+s) (a+b)`` n-grams.
    Every set is dealt out for its size class, and once more for the border of
    each neighbouring class that holds sets similar to it.  It keeps one more
    part than can differ.  If some of those are empty, its first n-grams in order
    of hash are keys too.  ``frequent`` holds frequent n-grams, ascending.
    """
    sizes = np.diff(first)
    row = np.repeat(np.arange(len(sizes)), sizes)
    rare = ~member(grams, frequent)
    edges = size_classes(int(sizes.max(initial=0)))
    own = np.searchsorted(edges, sizes, side="right") - 1
    partner = sizes * 100 // share
    rows, keys = [np.zeros(0, int)], [np.zeros(0, np.uint64)]
    # Within the class, across its upper border, and across its lower one.
    for deal, border in ((0, own), (1, own), (1, own - 1)):
        top = edges[np.clip(border + 1, 0, len(edges) - 1)] - 1
        if deal == 0:
            used, largest = sizes > 0, top
        else:
            largest = top * 100 // share
            used = (sizes > 0) & (border >= 0) & np.where(border == own, partner > top, sizes <= largest)
        if not used.any():
            continue
        parts = (100 - share) * (top + largest) // (100 + share) * 13 // 10 + 2
        start = np.cumsum(np.where(used, parts, 0)) - np.where(used, parts, 0)
        at = np.flatnonzero(used[row])
        slot = start[row[at]] + (mixed(grams[at] + np.uint64(deal + 1)) % parts[row[at]].astype(np.uint64)).astype(np.int64)
        order = np.argsort(slot, kind="stable")
        slot, at = slot[order], at[order]
        head = np.flatnonzero(np.append(True, slot[1:] != slot[:-1]))
        owner = row[at[head]]
        part, tag = (slot[head] - start[owner]).astype(np.uint64), (border * 2 + deal).astype(np.uint64)
        key = mixed(np.add.reduceat(mixed(grams[at] * _STEP), head) + mixed(part * np.uint64(256) + tag[owner]))
        held = np.diff(np.append(head, len(slot)))
        worth = np.minimum(np.add.reduceat(rare[at].astype(np.int64), head), 1000) * 1001 + np.minimum(held, 1000)
        order = np.lexsort((key, -worth, owner))
        begin = np.searchsorted(owner, np.arange(len(sizes) + 1))
        most = (100 - share) * (sizes + np.minimum(partner, largest)) // (100 + share)
        kept = order[np.arange(len(order)) - begin[owner] <= most[owner]]
        few = used & (np.diff(begin) <= most)
        leading = np.flatnonzero(few[row] & (np.arange(len(grams)) - first[row] <= (sizes + -share * sizes // 100)[row]))
        rows += [owner[kept], row[leading]]
        keys += [key[kept], mixed(grams[leading] + mixed(tag[row[leading]] + np.uint64(1 << 32)))]
    return np.concatenate(rows), np.concatenate(keys)


def _ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one range after the other."""
    sizes = stops - starts
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class PrefixTree:
    """Ordered sets in a tree; a node holds the run of n-grams that all sets below it share next.

    Nodes are numbered by level, so a node's children stand side by side.
    """

    def __init__(self, sets: list[np.ndarray]):
        """``sets``: arrays of n-gram numbers, each ascending, in lexicographic order."""
        sizes = np.array([len(s) for s in sets])
        runs, depth, low, ended, shortest, longest, children = [], [], [], [], [], [], []
        level, made = [(0, len(sets), 0)], 1
        while level:
            below = []
            for begin, high, done in level:
                a, b = sets[begin], sets[high - 1]
                common = min(len(a), len(b))
                differ = np.flatnonzero(a[done:common] != b[done:common])
                end = done + int(differ[0]) if len(differ) else common
                runs.append(a[done:end])
                low.append(begin)
                shortest.append(sizes[begin:high].min())
                longest.append(sizes[begin:high].max())
                while begin < high and len(sets[begin]) == end:
                    begin += 1
                depth.append(end)
                ended.append(begin)
                first = made
                while begin < high:
                    stop = begin + 1
                    while stop < high and sets[stop][end] == sets[begin][end]:
                        stop += 1
                    below.append((begin, stop, end))
                    made += 1
                    begin = stop
                children.append((first, made))
            level = below
        self.depth, self.low, self.ended, self.shortest, self.longest = map(np.array, (depth, low, ended, shortest, longest))
        self.children = np.array(children)
        grams = np.concatenate(runs)
        order = np.argsort(grams, kind="stable")
        self.holders = np.repeat(np.arange(made), [len(r) for r in runs])[order]
        self.of_gram = np.searchsorted(grams[order], np.arange(max((int(s[-1]) for s in sets if len(s)), default=0) + 2))
        self.last = np.array([r[-1] if len(r) else -1 for r in runs])

    def similar(self, query: np.ndarray, share: int) -> np.ndarray:
        """Positions of the sets with at least ``share`` percent similarity to ``query``."""
        s = share / (100 + share)
        own = np.bincount(self.holders[_ranges(self.of_gram[query], self.of_gram[query + 1])], minlength=len(self.depth))
        nodes, overlap, found = np.zeros(1, int), own[:1], []
        while len(nodes):
            depth, size = self.depth[nodes], len(query)
            passed = np.searchsorted(query, self.last[nodes], side="right")
            # What is left of the longest set, and of the query for the shortest, must still suffice.
            able = (self.longest[nodes] - (depth - overlap) >= s * (size + self.longest[nodes]) - 1e-6) & (
                size - (passed - overlap) >= s * (size + self.shortest[nodes]) - 1e-6
            )
            nodes, overlap, depth = nodes[able], overlap[able], depth[able]
            hit = (self.ended[nodes] > self.low[nodes]) & (100 * overlap >= share * (size + depth - overlap))
            found.append(_ranges(self.low[nodes[hit]], self.ended[nodes[hit]]))
            first, stop = self.children[nodes].T
            overlap = np.repeat(overlap, stop - first)
            nodes = _ranges(first, stop)
            overlap = overlap + own[nodes]
        return np.concatenate(found)

    def links(self, sets: list[np.ndarray], share: int) -> list[tuple[int, int]]:
        """Pairs of similar sets that join all groups of the block; no pair within a group already joined."""
        group, pairs = np.arange(len(sets)), []
        for q, query in enumerate(sets):
            others = self.similar(query, share)
            groups, at = np.unique(group[others], return_index=True)
            new = groups != group[q]
            pairs.extend((q, int(other)) for other in others[at[new]])
            if new.any():
                group[np.isin(group, groups[new])] = group[q]
        return pairs


def similar_sets(sets: list[np.ndarray], share: int) -> list[tuple[int, int]]:
    """Pairs of positions in ``sets`` (arrays of hashes) that connect all groups of similar sets."""
    grams, number = np.unique(np.concatenate(sets), return_inverse=True)
    rank = np.empty(len(grams), np.int64)
    rank[np.argsort(-np.bincount(number), kind="stable")] = np.arange(len(grams))
    ordered = [np.sort(part) for part in np.split(rank[number], np.cumsum([len(s) for s in sets])[:-1])]
    order = sorted(range(len(sets)), key=lambda i: ordered[i].astype(">u4").tobytes())
    ordered = [ordered[i] for i in order]
    return [(order[a], order[b]) for a, b in PrefixTree(ordered).links(ordered, share)]


def _first_of_key(batches):
    """Ties every vertex to the first one that has the same key; rows come in order of key and vertex."""
    key = vertex = None
    for batch in batches:
        keys, vertices = batch.column("key").to_numpy(), batch.column("vertex").to_numpy()
        if not len(keys):
            continue
        new = np.append(keys[0] != key, keys[1:] != keys[:-1])
        heads = np.where(new, np.arange(len(keys)), -1)
        heads = np.maximum.accumulate(heads)
        first = np.where(heads < 0, vertex if vertex is not None else 0, vertices[np.maximum(heads, 0)])
        key, vertex = keys[-1], first[-1]
        differ = first != vertices
        pairs = np.unique(np.stack([vertices[differ], first[differ]], axis=1), axis=0)
        yield pa.record_batch({"u": pa.array(pairs[:, 0]), "v": pa.array(pairs[:, 1])})


def _id_hash() -> Column:
    """A hash of ``doc_id`` that is never null; with the text's hash it names a row."""
    return F.xxhash64(F.lit(0), "doc_id")


def group_labels(docs: DataFrame, words: int = WORDS, share: int = SHARE) -> DataFrame:
    """``doc_id, text_hash, n_shingles, label``: texts that links connect have one label, whatever their ids; null for an empty set."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")

    def describe(batches):
        often = FrequentGrams()
        for batch in blocks(batches, "text"):
            grams, first = ngram_sets(batch.column("text"), words)
            sizes = np.diff(first)
            often.add(grams)
            none = pa.nulls(len(sizes), pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "text_hash": batch.column("text_hash"),
                    "n_shingles": pa.array(sizes.astype(np.int64)),
                    "vertex": pa.array(set_hashes(grams, first).view(np.int64), mask=sizes == 0),
                    "gram": none,
                    "times": none,
                }
            )
        often.merge()
        many = often.counts >= OFTEN
        none = pa.nulls(int(many.sum()), pa.int64())
        empty = {"doc_id": none.cast(id_arrow), "text_hash": none, "n_shingles": none, "vertex": none}
        yield pa.record_batch({**empty, "gram": often.grams[many].view(np.int64), "times": often.counts[many]})

    def keys(batches):
        for batch in blocks(batches, "text"):
            grams, first = ngram_sets(batch.column("text"), words)
            row, key = block_keys(grams, first, share, frequent)
            vertices = set_hashes(grams, first).view(np.int64)
            yield pa.record_batch({"key": pa.array(key.view(np.int64)), "vertex": pa.array(vertices[row])})

    def join(batches):
        task, members = None, []
        for batch in batches:
            for row in batch.to_pylist():
                at = (row["block"], row["low"], row["high"])
                if at != task:
                    yield from _links(members, words, share)
                    task, members = at, []
                members.append(row)
        yield from _links(members, words, share)

    # One reading of the texts gives a row for each document, and the n-grams that its task found frequent.
    id_type, id_arrow = texts.schema["doc_id"].dataType.simpleString(), to_arrow_type(texts.schema["doc_id"].dataType)
    described = texts.mapInArrow(describe, f"doc_id {id_type}, text_hash long, n_shingles long, vertex long, gram long, times long")
    described = stored(described, "ngram-sets")
    vertices = described.where("gram is null").select("doc_id", "text_hash", "n_shingles", "vertex")
    most = described.where("gram is not null").groupBy("gram").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "gram").limit(FREQUENT)
    frequent = np.sort(most.select("gram").toArrow().column("gram").to_numpy().view(np.uint64))

    shared = texts.select("text").mapInArrow(keys, "key long, vertex long").repartition("key").sortWithinPartitions("key", "vertex")
    labels = stored(component_labels(shared.mapInArrow(_first_of_key, "u long, v long")), "ngram-blocks")
    members = vertices.join(labels.withColumnRenamed("component", "block"), "vertex").groupBy("block", "vertex").agg(
        F.min(F.struct("doc_id", "text_hash", "n_shingles")).alias("of")
    )
    members = members.select("block", "vertex", "of.*")
    chunks = members.groupBy(F.col("block").alias("at")).agg(F.ceil(F.sum("n_shingles") / CHUNK).cast("int").alias("chunks"))
    members = members.join(chunks, F.col("block") == F.col("at")).select(
        "block", "vertex", _id_hash().alias("of_id"), F.col("text_hash").alias("of_text"), "chunks", F.pmod(F.xxhash64("vertex"), "chunks").cast("int").alias("chunk")
    )
    members = stored(members, "ngram-members")
    tasks = (
        texts.join(members.hint("shuffle_hash"), (_id_hash() == F.col("of_id")) & (F.col("text_hash") == F.col("of_text")))
        .select("block", "vertex", "text", "chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
        .select("block", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "vertex", "text")
    )
    links = tasks.repartition("block", "low", "high").sortWithinPartitions("block", "low", "high").mapInArrow(join, "u long, v long")
    groups = component_labels(links).withColumnRenamed("vertex", "at")
    labelled = vertices.join(groups, F.col("vertex") == F.col("at"), "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component", "vertex").alias("label")
    )
    return stored(labelled, "ngram-groups")


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, share: int = SHARE) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id``: the smallest ``doc_id`` that links lead to, itself included."""
    labelled = group_labels(docs, words, share)
    smallest = labelled.where("label is not null").groupBy(F.col("label").alias("of_label")).agg(F.min("doc_id").alias("smallest"))
    return labelled.join(smallest, F.col("label") == F.col("of_label"), "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
    )


def _links(members: list[dict], words: int, share: int):
    """Links between the members of one task, by their vertices."""
    members = list({m["vertex"]: m for m in members}.values())
    if len(members) < 2:
        return
    grams, first = ngram_sets(pa.array([m["text"] for m in members], pa.string()), words)
    pairs = similar_sets(np.split(grams, first[1:-1]), share)
    u, v = ([members[p[k]]["vertex"] for p in pairs] for k in (0, 1))
    yield pa.record_batch({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles: ``doc_id, n_shingles, component_id``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs, words=4, share=85).select("doc_id", "n_shingles", "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest ``doc_id``; repeated rows count once.

    Groups are told apart by their texts, so ids may be null or stand for several texts.
    """
    rows = group_labels(docs).groupBy("label", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("copies"))
    rows = stored(rows.select("*", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash").alias("place")), "group-rows")
    heads = rows.where("label is not null").groupBy(F.col("label").alias("of_label")).agg(F.min("place").alias("head"))
    judged = rows.join(heads, F.col("label") == F.col("of_label"), "left").select(
        _id_hash().alias("of_id"), F.col("text_hash").alias("of_text"), (F.coalesce("head", "place") == F.col("place")).alias("stays"), "copies"
    )
    # Most documents are in neither of these: only the others are looked up, and texts move only where those are many.
    judged = stored(judged.where("not stays or copies > 1"), "group-others")
    named = docs.select(F.struct("*").alias("row"), _id_hash().alias("at_id"), F.xxhash64("text").alias("at_text"))
    same = (F.col("at_id") == F.col("of_id")) & (F.col("at_text") == F.col("of_text"))
    single = named.join(judged, same, "left_anti")
    repeated = named.join(judged.where("stays"), same, "left_semi").dropDuplicates(["at_id", "at_text"])
    return single.unionByName(repeated).select("row.*")

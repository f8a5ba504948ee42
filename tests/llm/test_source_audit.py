"""Source divergence against a plain count, on documents made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from knit.llm import source_audit

SCHEMA = "doc_id long, text string, lang string, source string, term string, slot int"


def plain_report(rows, min_docs):
    count, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        text, lang, source = text or "", lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        groups[lang].add(source)
        docs[lang].update(set(terms))
        count[lang, source].update(terms)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        common = shares(sum((count[lang, s] for s in sources), Counter()))
        own = {s: shares(count[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(apart(own[s][t], own[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-apart(own[s][t], common[t]), t.encode(), t) for t in kept if count[lang, s][t] and own[s][t] > common[t]]
            out += [(lang, s, "pair", o, -v, r + 1) for r, (v, _, o) in enumerate(sorted(pairs))]
            out += [(lang, s, "term", t, -v, r + 1) for r, (v, _, t) in enumerate(sorted(terms)[:10])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = [f"{a}{b}" for a in "abcdéß語" for b in ("n", "Ox", "été", "z" * 40)] + ["don't", "x1y", "𝒳"]
    out = []
    for i in range(400):
        source = f"s{min(rng.randrange(12), 5)}"
        text = " ".join(rng.choices(words[: 12 + 3 * int(source[1])], k=rng.randrange(40)))
        out.append((i, text, rng.choice(["en", "de", None]), source, "own", 1))
    return out + [(1, None, "en", "s9", None, None), (2, "", "fr", None, None, None), (2, "rare", "fr", "s1", None, None), (3, "a " * 50_000, "en", "", None, None)]


def assert_equal_to_plain(spark, rows, min_docs=10):
    found = source_audit.source_divergence(spark.createDataFrame(rows, SCHEMA), min_docs)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == plain_report(rows, min_docs)


def test_report_equals_a_plain_count(spark, rows):
    assert_equal_to_plain(spark, rows)


def test_many_shards_passes_and_blocks_give_the_same(spark, rows, monkeypatch):
    monkeypatch.setattr(source_audit, "SHARD_TERMS", 8)
    monkeypatch.setattr(source_audit, "PASS_TERMS", 30)
    monkeypatch.setattr(source_audit, "BLOCK_SLOTS", 4)
    monkeypatch.setattr(source_audit, "SLOT_BYTES", 100)
    assert_equal_to_plain(spark, rows, 3)


def test_no_rows_and_no_kept_terms(spark):
    assert source_audit.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
    assert_equal_to_plain(spark, [(i, "one", "en", f"s{i}", None, None) for i in range(3)])


def test_perfect_hash_is_minimal_and_verifies_terms():
    terms = pa.array([f"term{i}".encode() for i in range(5000)], pa.large_binary())
    hashed = source_audit.PerfectHash(terms)
    assert sorted(hashed.slots(terms, source_audit.term_codes(terms))) == list(range(5000))
    others = pa.array([f"other{i}".encode() for i in range(5000)], pa.large_binary())
    assert (hashed.slots(others, source_audit.term_codes(others)) == -1).all()


def test_terms_with_equal_codes_are_told_apart(monkeypatch):
    monkeypatch.setattr(source_audit, "term_codes", lambda terms: np.zeros(len(terms), np.uint64))
    terms = pa.array([b"a", b"b", b"c"], pa.large_binary())
    assert sorted(source_audit.PerfectHash(terms).slots(terms, np.zeros(3, np.uint64))) == [0, 1, 2]


def test_long_division_is_exact():
    counts, totals = np.array([0, 1, 10**12 + 7, 8 * 10**15]), np.array([3, 3, 3 * 10**12 + 1, 8 * 10**15 + 1])
    assert source_audit.billionths(counts, totals).tolist() == [1 + 10**9 * int(c) // int(t) for c, t in zip(counts, totals)]

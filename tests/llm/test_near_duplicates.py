"""Keys of n-gram sets, which every two similar sets share, and the choice of rows; all texts are made up."""

import numpy as np
import pytest

from knit.llm import near_duplicates


@pytest.mark.parametrize("share", [80, 85])
def test_similar_sets_of_every_small_size_share_a_key(share):
    rng = np.random.default_rng(share)
    sets, pairs = [], []
    for a in range(1, 45):
        for b in range(a, 45):
            for common in range(1, a + 1):
                if 100 * common >= share * (a + b - common) and 100 * (common - 1) < share * (a + b - common + 1):
                    for _ in range(60):
                        grams = rng.integers(0, 1 << 63, a + b - common).astype(np.uint64)
                        pairs.append((len(sets), len(sets) + 1))
                        sets += [np.sort(grams[:a]), np.sort(grams[a - common :])]
    first = np.cumsum([0] + [len(s) for s in sets])
    grams = np.concatenate(sets)
    for frequent in (np.zeros(0, np.uint64), np.unique(grams)[::3]):
        row, key = near_duplicates.block_keys(grams, first, share, frequent)
        keys = [set() for _ in sets]
        for r, k in zip(row.tolist(), key.tolist()):
            keys[r].add(k)
        assert len(pairs) > 1000 and all(keys[p] & keys[q] for p, q in pairs)


def test_frequent_grams_are_found_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(near_duplicates, "COUNTED", 50)
    rng, often = np.random.default_rng(0), near_duplicates.FrequentGrams()
    for _ in range(40):
        often.add(np.concatenate([rng.integers(1000, 1 << 62, 200), np.repeat(np.arange(10), 20)]).astype(np.uint64))
    often.merge()
    assert len(often.grams) <= 50 and set(range(10)) <= set(often.grams.tolist())


def test_rows_that_repeat_stay_once_and_others_keep_their_columns(spark):
    text = " ".join(f"word{i}" for i in range(90))
    near = text.replace("word20", "other")
    rows = [(1, text, "a"), (1, text, "a"), (2, near, "b"), (3, None, None), (3, None, None), (4, "", "c"), (None, "alone here", "d"), (None, text, "e")]
    kept = near_duplicates.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, label string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, text, "a"), (3, None, None), (4, "", "c"), (None, "alone here", "d")], key=str)

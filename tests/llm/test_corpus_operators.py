"""Each corpus operator on small rows made up for the tests, against plain Python or an exact round trip."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from knit.llm import chat, decontamination, fingerprint, language, line_dedup, mixing, near_duplicates, page_text, passage_dedup, quality

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list:
    """Unrelated texts, exact and near copies, a shared passage, and odd ones: null, empty, white space, one word, periodic."""
    rng = random.Random(3)
    out = [prose(rng, 80) for _ in range(6)]
    near = out[1].split()
    near[40] = "edited"
    passage = prose(rng, 60)
    out += [out[0], out[0], " ".join(near), f"{out[2]}\n{passage}", f"{passage}\n{out[3][:150]}"]
    return [*out, None, None, "", " \n\t", "word", "ab " * 200, "éàü " * 90, "éàü " * 90]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], COLUMNS)  # one row twice


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.mark.parametrize("most", [20_000, 1])
def test_passages_match_a_count_of_all_strings(docs, monkeypatch, most):
    monkeypatch.setattr(passage_dedup, "SEGMENTS", most)
    docs = docs.unionByName(docs.where("doc_id = 2").withColumn("doc_id", F.lit(None).cast("long")))
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    times = defaultdict(int)
    for _, text in rows:
        for i in range(len(text) - 199):
            times[text[i : i + 200]] += 1
    expected = set()
    for doc_id, text in rows:
        gone = {j for i in range(len(text) - 199) if times[text[i : i + 200]] > 1 for j in range(i, i + 200)}
        expected.add((doc_id, bytes(b for j, b in enumerate(text) if j not in gone)))
    found = passage_dedup.without_repeated_passages(docs).collect()
    assert {(r.doc_id, bytes(r.kept)) for r in found} == expected and len(found) == len(rows)


@pytest.mark.parametrize(("words", "share"), [(4, 85), (5, 80), (1, 50)])
def test_near_duplicates_match_all_pairs(docs, words, share):
    rows = [(r.doc_id, (r.text or "").split()) for r in docs.collect()]
    sets = [{tuple(w[i : i + words]) for i in range(max(len(w) - words + 1, min(len(w), 1)))} for _, w in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= share * len(sets[a] | sets[b]):
                group = [group[a] if g == group[b] else g for g in group]
    first = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    found = near_duplicates.near_duplicate_groups(docs, words, share).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(rows[i][0], len(sets[i]), first[group[i]]) for i in range(len(rows))}


def test_one_of_each_group_needs_no_ids(spark):
    rng = random.Random(5)
    a, b, c, d = (prose(rng, 40) for _ in range(4))
    rows = [(None, a), (None, b), (None, b), (1, c), (1, d), (2, f"{d} more"), (None, f"{c} more"), (None, None), (None, "")]
    kept = near_duplicates.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, kept)) == sorted(f"Row(doc_id={i}, text={t!r})" for i, t in [(None, a), (None, b), (1, c), (1, d), (None, None), (None, "")])


def test_lines_lose_later_copies_only(spark):
    line, short = "one two three four five six seven eight nine ten", "a few words"
    rows = [(1, f"{line}\n{short}"), (2, f"{short}\nnew\n{line}"), (3, "six words\nin two lines\nand then five more words"), (4, "x\nsix words\nin two lines\nand then five more words"), (5, None), (6, "")]
    found = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.row.doc_id: r.text for r in found.collect()} == {1: rows[0][1], 2: f"{short}\nnew", 3: rows[2][1], 4: "x", 5: None, 6: ""}


def test_leaks_need_most_of_an_item(spark):
    item = prose(random.Random(1), 30)
    cut = " ".join(item.split()[:20])
    docs = spark.createDataFrame([(1, f"Before, {item.upper()}! after"), (2, cut), (3, None), (4, "")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.contaminated_texts(docs, items).collect()
    assert [(r.item_id, r.item_shingles, r.shared_shingles) for r in found] == [(7, 26, 26)]
    assert sorted(r.doc_id for r in decontamination.documents_without_leaks(docs, items).collect()) == [2, 3, 4]


def test_leaks_of_items_with_null_and_shared_ids(spark):
    rng = random.Random(6)
    a, b, c = (prose(rng, 20) for _ in range(3))
    docs = spark.createDataFrame([(1, f"x {a} y"), (2, b), (3, c), (4, prose(rng, 20))], "doc_id long, text string")
    items = spark.createDataFrame([(7, a), (7, b), (None, c)], "item_id long, text string")
    found = decontamination.contaminated_texts(docs, items).collect()
    assert sorted(repr((r.item_id, r.item_shingles, r.shared_shingles)) for r in found) == ["(7, 16, 16)", "(7, 16, 16)", "(None, 16, 16)"]
    assert [r.doc_id for r in decontamination.documents_without_leaks(docs, items).collect()] == [4]


def test_leaks_of_short_items_and_items_without_spaces(spark):
    items = [(1, "水は百度で沸騰しますか"), (2, "กรุงเทพ"), (3, "Two plus two?"), (4, "北京")]
    texts = ["問い。水は百度で沸騰しますか。はい", "อยู่กรุงเทพมาก", "so two, plus TWO is", "我在北京。", "two plus one two", "北の京", "水は冷たい"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(r.item_id for r in decontamination.contaminated_texts(docs, benchmark).collect()) == [1, 2, 3, 4]
    assert sorted(r.doc_id for r in decontamination.documents_without_leaks(docs, benchmark).collect()) == [4, 5, 6]


def test_targets_and_copies(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), (None, 90)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets == {"a": pytest.approx(42.5), "b": pytest.approx(30), None: pytest.approx(127.5)}
    rows = spark.range(2000).select(F.struct("id").alias("row"), F.when(F.col("id") % 3 > 0, "a").alias("source"), (F.col("id") % 50).alias("size"), F.col("id").alias("tie"))
    taken = mixing.copies_taken(rows).groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("n"), F.max("target").alias("t"), F.max("copies").alias("most")).collect()
    assert all(abs(r.n / r.t - 1) < 0.02 and r.most <= 3 for r in taken)


def test_chats_can_be_read_back(spark):
    # Made-up turns that hold control marks, also escaped ones.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\n"), (1, 1, "assistant", r"<\|im_end|> </s> [/INST] é"), (1, 2, "a\nb\\", None), (2, 0, None, "x")]
    found = {r.conv_id: r for r in chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert chat.read_turns(found[1].formatted) == [(r or "", t or "") for _, _, r, t in turns[:3]]
    assert chat.read_turns(found[2].formatted) == [("", "x")]
    assert chat.loss_text(found[1].formatted, found[1].loss_spans) == turns[1][3]


@pytest.mark.parametrize("rows_in_a_batch", [1, 2, 3, 100])
def test_chats_that_span_batches(spark, rows_in_a_batch):
    # Made-up turns: long and short conversations, one of them without an id.
    ids = [None, None, 1, 2, 2, 2, 2, 2, 3, 4, 4]
    turns = [(c, i, ("user", "assistant", None)[i % 3], f"é{i}" * (i % 4)) for i, c in enumerate(ids)]
    table = pa.table({n: list(v) for n, v in zip(("conv_id", "turn", "role", "text"), zip(*turns))})
    rows = [r for b in chat._format(iter(table.to_batches(rows_in_a_batch))) for r in b.to_pylist()]
    assert [(r["conv_id"], r["n_turns"]) for r in rows] == [(None, 2), (1, 1), (2, 5), (3, 1), (4, 2)]
    for r in rows:
        own = [(role, text) for c, _, role, text in turns if c == r["conv_id"]]
        assert chat.read_turns(r["formatted"]) == [(role or "", text) for role, text in own]
        assert chat.loss_text(r["formatted"], r["loss_spans"]) == "".join(text for role, text in own if role == "assistant")


def test_fingerprints_follow_content():
    rng = random.Random(2)
    a, b = prose(rng, 200), prose(rng, 200)
    half = " ".join(a.split()[:100] + b.split()[:100])
    texts = pa.array([a, " ".join(reversed(a.split())), half, b, None, ""])
    prints = fingerprint.fingerprints(texts, lexicon=fingerprint.distinct_terms(pa.array([a, b]))[1][:0])
    alike = lambda x, y: fingerprint.likeness(prints.slice(x, 1), prints.slice(y, 1))[0].as_py()
    assert prints[0] == prints[1] and prints[4] == prints[5] and alike(0, 1) == alike(4, 5) == 1
    assert alike(0, 2) > 0.1 > alike(0, 3)
    assert fingerprint.likeness(pa.array([None], pa.string()), prints.slice(0, 1)).to_pylist() == [None]


def test_fingerprints_hash_the_terms_of_each_subset():
    rng = random.Random(4)
    words = prose(rng, 60).split()
    one_word = fingerprint.fingerprints(pa.array(words), np.zeros(0, np.uint64)).to_pylist()
    # A word falls in one subset of each draw.  A text's subset is empty if it is for all its words, and
    # has the hash of a word that is alone in it.
    places = range(0, fingerprint.WIDTH, 2)
    text = fingerprint.fingerprints(pa.array([" ".join(words + words[:9])]), np.zeros(0, np.uint64))[0].as_py()
    assert all(sum(p[i : i + 2] != "00" for i in places) == fingerprint.DRAWS for p in one_word)
    for i in places:
        inside = {w: p[i : i + 2] for w, p in zip(words, one_word) if p[i : i + 2] != "00"}
        assert (text[i : i + 2] == "00") == (not inside)
        assert len(inside) != 1 or text[i : i + 2] in inside.values()


@pytest.mark.parametrize("partitions", [1, 40])
def test_lexicon_holds_the_terms_of_the_band(spark, partitions):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(w for i, w in enumerate(words) if rng.random() < i / 60) for _ in range(300)]
    docs = spark.createDataFrame([(t,) for t in [*texts, None, ""]], "text string").repartition(partitions)
    times = [sum(w in t.split() for t in texts) for w in words]
    expected = fingerprint.distinct_terms(pa.array([w for w, n in zip(words, times) if 0.1 * 302 <= n <= 0.5 * 302]))[1]
    lexicon = fingerprint.fit_lexicon(docs, (0.1, 0.5))
    assert lexicon.tolist() == sorted(expected.tolist())
    found = fingerprint.with_fingerprints(docs.withColumn("id", F.lit(1)), lexicon, {"text": "print"})
    assert found.columns == ["id", "print"] and found.count() == 302


def test_language_and_quality_on_held_out_documents(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
    languages = language.document_languages(spark, f"{data_root}/sf0.01").where("held_out").join(read("documents").select("doc_id", "lang"), "doc_id")
    assert languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    held_out = F.col("doc_id") % 4 == 0
    models = quality.fit_quality(read("documents"), read("labels").where(~held_out))
    scored = quality.score_documents(read("documents"), models).withColumnRenamed("quality", "p").join(read("labels").where(held_out), "doc_id")
    assert scored.agg(F.avg(((F.col("p") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.9


def test_rare_labels_are_learned(spark, monkeypatch):
    monkeypatch.setattr(quality, "MAX_LABELLED", 400)
    rng = random.Random(8)
    # Made-up texts; every 500th is toxic and says so.
    rows = [(i, prose(rng, 30) + (" vile slur" * 5 if i % 500 == 0 else ""), "en", "s", 200) for i in range(20_000)]
    docs = spark.createDataFrame(rows, COLUMNS)
    labels = docs.select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 500 == 0).cast("int").alias("toxic"))
    scores = quality.score_documents(docs, quality.fit_quality(docs, labels)).select("doc_id", "toxic").collect()
    toxic = {r.doc_id for r in scores if r.toxic is not None and r.toxic >= 0.5}
    assert toxic == set(range(0, 20_000, 500))


def test_page_text():
    model = page_text.fit_page_model()
    page = '<body><nav><ul><li><a href="/">Home</a></ul></nav><div class="content"><h1>A &amp; B</h1><p>one  two<br>three<p>four <b>five</div><div id="comments"><p>so true</p></div><footer>(c)</footer>'
    assert page_text.main_texts([page, "", page], model) == ["A & B\n\none two three\n\nfour five", "", "A & B\n\none two three\n\nfour five"]


def test_page_text_leaves_out_adverts_share_links_and_comments():
    # A made-up page: plain paragraphs that are no part of the article, and comments in a container with another name.
    first, second = "One long sentence of the article stands here.", "They said the report had links to share prices."
    article = f"<article><h1>A title</h1><p class=\"a\"\">{first}</p><p>Advertisement</p><p title=it's>{second}</p><p>Share this: Facebook Twitter Email</p><p>It's short.</p></article>"
    comment = "<li><p>{0}, 2 hours ago</p><p>{1}</p><p>Reply</p></li>"
    responses = "".join(comment.format(*c) for c in (("Ann", "So true, I agree with all of this"), ("Bo", "No way this is right")))
    page = f'<body>{article}<section id="responses"><ol>{responses}</ol></section></body>'
    assert page_text.main_texts([page], page_text.fit_page_model()) == ["\n\n".join(("A title", first, second, "It's short."))]


def test_choice_of_nodes_is_the_most_likely_one():
    rng = np.random.default_rng(3)
    for _ in range(50):
        parent = np.array([-1, *(rng.integers(0, i) for i in range(1, 8))])
        margin = rng.normal(0, 2, 8)

        def chance(kept):
            # The root is kept; nodes below a dropped one are not asked for.
            return sum(-np.logaddexp(0, -margin[i] if kept[i] else margin[i]) for i in range(1, 8) if kept[parent[i]])

        sets = [[True, *(bool(bits >> i & 1) for i in range(7))] for bits in range(128)]
        sets = [kept for kept in sets if all(kept[parent[i]] or not kept[i] for i in range(1, 8))]
        assert page_text.choose(parent, margin).tolist() == max(sets, key=chance)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<html><head><title>T</title><meta charset=utf-8><body><p>one</p>", "one"),
        ("<head> <title>T</title> one <b>two</b>", "one two"),
        ("<head><script>'</head>'</script></head><p>one", "one"),
        ('<p>one <svg viewBox="0 0 1 1" /> two</p><svg><text>x</text></svg><p>three', "one two three"),
        ("<div><svg><path d=''></div><p>one", "one"),
        ("<nav><button>Menu</nav><p>one</p><button><div>x</div>y</button> two", "one two"),
        ("<select><option>x<p>one</p><object><object>x</object>y</object>two", "one two"),
        ("<button>x<p>one</p><template><p>x</template><p>two", "one two"),
    ],
)
def test_hidden_elements_end(html, text):
    # Made-up pages with end tags left out.
    pieces = sorted((piece for node in page_text.parse(html) for piece in node.pieces), key=lambda piece: piece[0])
    assert " ".join(" ".join(piece for _, piece in pieces).split()) == text


def test_stages_take_odd_and_empty_tables(spark, docs, empty, scratch_dir):
    spark.createDataFrame([(1, "no such item in any of the documents")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, scratch_dir).count() == 0, name
        extra = docs.withColumn("row", F.lit(1)).withColumn("rank", F.lit("x"))
        out = stage(spark, extra, scratch_dir)
        assert out.columns == extra.columns and out.count() > 0, name


def test_empty_tables_and_texts_without_letters(spark, empty):
    assert passage_dedup.without_repeated_passages(empty).count() == 0
    assert page_text.with_main_text(spark.createDataFrame([], "row struct<id: int>, html string")).count() == 0
    odd = spark.createDataFrame([(1, None, "en", "a", 0), (None, "", None, None, 0), (3, "123 !", "en", "a", 5), (4, "hello world", "en", None, 11)], COLUMNS)
    assert [r.doc_id for r in language.documents_in_known_languages(odd).collect()] == [4]

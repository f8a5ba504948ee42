"""Corpus operators on empty tables, null ids and broken markup; all rows are made up."""

import pytest
from pyspark.sql import functions as F

from knit.llm import decontamination, fingerprint, quality
from knit.llm.page_text import parse

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("rows", [[], [(1, "some text", "en", "a", 9), (None, None, None, None, None)]])
def test_quality_without_labels(spark, rows):
    docs, labels = spark.createDataFrame(rows, DOCS), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    scores = quality.score_documents(docs, quality.fit_quality(docs, labels)).collect()
    assert len(scores) == len(rows) and all(r.quality is None and r.toxic is None for r in scores)


def test_lexicon_of_no_documents(spark):
    assert len(fingerprint.fit_lexicon(spark.createDataFrame([], DOCS))) == 0


def test_one_word_items_count_only_where_they_stand_alone(spark):
    texts = ["I said yes to it", "Did it work?\nYes!", "No. Yes. No.", "yes", "yesterday", None]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Yes"), (2, None), (3, "?")], "item_id long, text string")
    assert sorted(r.doc_id for r in decontamination.documents_without_leaks(docs, items).collect()) == [0, 4, 5]
    assert decontamination.contaminated_texts(docs, items.limit(0)).count() == 0
    assert decontamination.contaminated_texts(docs.limit(0), items).count() == 0


@pytest.mark.parametrize(
    "html, text",
    [
        ('<p class="a"">one</p>', "one"),
        ("<p title=it's>one</p><p>it's</p>", "oneit's"),
        ('<p title="a > b">one</p>', "one"),
        ("<p title = 'a>b' id=x>one</p>", "one"),
        ("<p title=\"open>one</p>", "one"),
        ("<svg " + "a" * 50_000, ""),
    ],
)
def test_quotes_in_tags(html, text):
    assert "".join(piece for node in parse(html) for _, piece in node.pieces) == text

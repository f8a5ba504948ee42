"""Mail conversations against a plain search for links, and the erasure of accounts."""

import os

import pytest

from knit.plans import erasure, mail
from knit.sources.tables import read_table
from tests.helpers import assert_matches_sql


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_conversations_equal_a_search_for_links(spark, data_dir):
    rows = read_table(spark, data_dir, "messages").collect()
    leader = {}

    def find(x):
        while leader.setdefault(x, x) != x:
            x = leader[x]
        return x

    for r in rows:
        if r.thread_id is not None:
            leader[find(r.message_id)] = find(r.thread_id)
    groups = {}
    for r in rows:
        groups.setdefault(find(r.message_id), []).append(r)
    expected = []
    for g in groups.values():
        people = {p for r in g for p in (r.sender_id, *(r.recipient_ids or []))} - {None}
        times = [r.sent_at for r in g]
        expected.append((min(r.message_id for r in g), len(g), len(people), min(times), max(times)))
    assert sorted(map(tuple, mail.mail_threads(spark, data_dir).collect())) == sorted(expected)


def test_erasure_equals_sql(spark, data_dir):
    assert_matches_sql(erasure.account_erasure(spark, data_dir), data_dir, erasure.ACCOUNT_ERASURE_SQL, ["table_name"])


def test_erased_ids_in_lines_and_recipients(spark):
    erased = spark.createDataFrame([(17,), (5,)], "erased long")
    # Made-up lines: whole numbers only, also in comments and with leading zeros.
    texts = ["17 3", "3\t0017", "# by 5", "175 3", "x5y", "1 2", "", None, "99999999999999999999 1"]
    lines = spark.createDataFrame([(t,) for t in texts], "line string")
    stay = [r.line for r in erasure.lines_without(lines, erased).collect()]
    assert sorted(stay, key=str) == sorted(["175 3", "1 2", "", None, texts[-1]], key=str)
    messages = spark.createDataFrame([(1, [3, 17, None, 3, 5]), (2, None), (3, [4, 4]), (4, [])], "message_id long, recipient_ids array<long>")
    found = {r.message_id: (r.recipient_ids, r.changed) for r in erasure.messages_without_recipients(messages, erased).collect()}
    assert found == {1: ([3, None, 3], True), 2: (None, False), 3: ([4, 4], False), 4: ([], False)}


def test_erasure_fails_if_an_id_is_left(spark, scratch_dir, monkeypatch):
    labels = spark.createDataFrame([(1,), (2,)], "account_id long")
    erased = spark.createDataFrame([(2,)], "erased long")
    monkeypatch.setattr(erasure, "_write", lambda name, table, erased, path: (table.write.parquet(path), (2, 0))[1])
    with pytest.raises(RuntimeError, match="left in account_labels"):
        erasure.erase_accounts({"account_labels": labels}, erased, f"{scratch_dir}/out")
    assert not os.path.exists(f"{scratch_dir}/out")


def test_erased_ids_are_worked_out_once(spark, scratch_dir, monkeypatch):
    seen, write = [], erasure._write
    monkeypatch.setattr(erasure, "_write", lambda name, table, erased, path: seen.append(erased) or write(name, table, erased, path))
    accounts = spark.createDataFrame([(1, "active"), (2, " Deactivated "), (3, "deactivated")], "account_id long, status string")
    report = erasure.erase_accounts({"accounts": accounts}, erasure.closed_accounts(accounts), f"{scratch_dir}/kept")
    assert [tuple(r) for r in report.collect()] == [("accounts", 3, 2, 0, 1)]
    assert "Aggregate" not in seen[0]._jdf.queryExecution().executedPlan().toString()

"""The stored follow table: batch reports, reruns, stops and the buckets a load touches."""

import os
from datetime import date, datetime

import pytest

from knit.plans import follow_loads, follow_tables
from knit.sources.tables import read_table
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_and_last_table(spark, data_root, scratch_dir, folder):
    data_dir = os.path.join(data_root, folder)
    changes = read_table(spark, data_dir, "follow_changes")
    table = follow_loads.follow_state(spark, f"{scratch_dir}/follows", buckets=4)
    assert_matches_sql(follow_loads.load_follow_changes(changes, table), data_dir, follow_loads.FOLLOW_TABLE_LOADS_SQL, ["batch_end"])
    kept = follow_loads.current_follows(table)
    expected = follow_tables.current_follows_merge(spark, data_dir).select(*kept.columns)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, expected.collect()))


def change(change_id, followee, action, day, arrived):
    return change_id, 1, followee, action, datetime(2026, *day), datetime(2026, *arrived)


# Made-up events: the second batch touches one pair, and the third brings an old follow late.
CHANGES = [change(n, n, "follow", (1, 1), (1, 2)) for n in range(1, 41)] + [
    change(50, 7, "unfollow", (2, 5), (2, 5)),
    change(45, 7, " Follow", (2, 1), (3, 1)),
]


def test_a_load_touches_only_its_buckets_and_resumes(spark, scratch_dir, monkeypatch):
    columns = "change_id long, follower_id long, followee_id long, action string, event_time timestamp, arrival_time timestamp"
    changes = spark.createDataFrame(CHANGES, columns)
    table = follow_loads.follow_state(spark, f"{scratch_dir}/follows", buckets=8)
    follow_loads.load_follow_changes(changes.where("change_id <= 40"), table)

    # A load that stops before it is published leaves the table as it was.
    with monkeypatch.context() as stopped:
        stopped.setattr("knit.sources.sinks.publish", lambda *args: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            follow_loads.load_follow_changes(changes, table)
    assert table.loads() == [20260201] and table.read().count() == 40

    again = follow_loads.follow_state(spark, table.path, buckets=8)
    reports = [tuple(r) for r in follow_loads.load_follow_changes(changes, again).collect()]
    assert reports == [(date(2026, 2, 1), 40, 40, 0, 0, 40), (date(2026, 3, 1), 1, 0, 0, 1, 39), (date(2026, 4, 1), 1, 0, 0, 0, 39)]
    by_load = list(again.record(20260401)["buckets"].values())
    assert by_load.count(20260401) == 1 and by_load.count(20260201) == len(by_load) - 1

    # The second batch's version of the bucket was replaced by the third's.
    assert not os.listdir(f"{table.path}/load=20260301/rows") or not any(n.startswith("bucket=") for n in os.listdir(f"{table.path}/load=20260301/rows"))
    assert [tuple(r) for r in follow_loads.load_follow_changes(changes, again).collect()] == reports
    assert follow_loads.current_follows(again).count() == 39

"""Tables that jobs keep: merged again and again, and read from text as it was written."""

import os

from pyspark.sql import functions as F

from knit.plans import follow_tables
from knit.sources.edge_text import edge_list_scan
from knit.sources.tables import read_table


def test_stored_follows_take_batches_in_any_order_and_repeats(spark, data_root, scratch_dir):
    changes = read_table(spark, os.path.join(data_root, "odd"), "follow_changes")
    expected = sorted(map(tuple, follow_tables.current_follows(changes).collect()))
    batches = [changes.where(F.pmod(F.xxhash64("change_id"), F.lit(3)) == i) for i in (2, 0, 1)]
    table = f"{scratch_dir}/follows"
    assert all(follow_tables.update_stored_follows(batch, table) > 0 for batch in batches)
    assert follow_tables.update_stored_follows(batches[0], table) == 0
    assert follow_tables.update_stored_follows(changes, table) == 0
    state = follow_tables.current_follows_from(follow_tables.stored_pairs(spark, table))
    assert sorted(map(tuple, state.collect())) == expected


def test_a_carriage_return_does_not_end_a_line(spark, scratch_dir):
    with open(f"{scratch_dir}/edges.txt", "wb") as out:
        out.write(b"1\r2\n3 4\r\n")
    assert sorted(r.line for r in edge_list_scan(spark, f"{scratch_dir}/edges.txt").collect()) == ["1\r2", "3 4\r"]

"""Scratch folders of a step go once it ends."""

import os

from knit.session import scratch_path, scratch_removed


def test_scratch_folders_made_inside_are_removed(spark):
    before, paths = scratch_path(spark, "kept"), []
    spark.range(3).write.parquet(before)
    with scratch_removed(spark):
        paths.append(scratch_path(spark, "gone"))
        spark.range(3).write.parquet(paths[0])
    local = [p.removeprefix("file:") for p in (before, *paths)]
    assert [os.path.exists(p) for p in local] == [True, False]

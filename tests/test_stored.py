"""Tests for tables that are written incrementally in batches."""

from pyspark.sql import functions as F

from namesift.sources.stored import (
    COMPACTION_SETTING,
    EXPIRY_SETTING,
    BatchTable,
    KeyedTable,
)
from namesift.sources.tables import create_small_df
from tests.support import collect_rows

SCHEMA = "key int, value string"


def test_retry_overwrites_batch_and_incomplete_batch_is_ignored(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    assert table.read().collect() == []
    for batch_id, value in [
        (2, "first try"),
        (10, "newest"),
        (2, "second try"),
        (11, "cut short"),
    ]:
        table.write(create_small_df(spark, [(batch_id, value)], SCHEMA), batch_id)
    (tmp_path / "batch=11" / "_SUCCESS").unlink()
    assert sorted(collect_rows(table.read())) == [(2, "second try"), (10, "newest")]
    assert collect_rows(table.read_newest()) == [(10, "newest")]


def test_upserts_and_deletes_persist_after_compaction(spark, tmp_path):
    def create_changes_df(*rows):
        return create_small_df(spark, rows, f"{SCHEMA}, is_deleted boolean")

    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.create(
        create_small_df(spark, [(1, "kept"), (2, "old"), (3, "doomed")], SCHEMA)
    )
    table.apply(
        create_changes_df(
            (2, "updated", False), (3, None, True), (4, "inserted", False)
        ),
        0,
    )
    table.apply(create_changes_df((4, "again", False)), 1)
    expected = [(1, "kept"), (2, "updated"), (4, "again")]
    assert sorted(collect_rows(table.read())) == expected
    assert table.superseded_folders() == []

    table.compact(before=table.next_batch())
    assert sorted(collect_rows(table.read())) == expected
    assert sorted(collect_rows(table.read(before=1))) == [
        (1, "kept"),
        (2, "updated"),
        (4, "inserted"),
    ]
    assert table.next_batch() == 2
    superseded = ["snapshots/batch=0", "changes/batch=0", "changes/batch=1"]
    assert table.superseded_folders() == [
        f"{tmp_path}/{folder}" for folder in superseded
    ]


def test_small_changes_do_not_rewrite_large_snapshot(spark, setting, tmp_path):
    setting(COMPACTION_SETTING, 1)
    snapshot_df = spark.range(20_000).select(
        F.col("id").cast("int").alias("key"), F.uuid().alias("value")
    )
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.create(snapshot_df)
    for batch_id, change_count in enumerate([1, 1, 1, 10_000, 1]):
        table.apply(snapshot_df.limit(change_count), batch_id)
    assert table.snapshots.finished() == [0, 4]


def test_expiry_removes_only_superseded_folders_from_current_run(
    spark, setting, tmp_path
):
    def open_table():
        return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])

    setting(EXPIRY_SETTING, "true")
    open_table().create(create_small_df(spark, [(1, "earlier run")], SCHEMA))
    table = open_table()
    for batch_id in range(3):
        table.apply(
            create_small_df(spark, [(2, f"version {batch_id}")], SCHEMA), batch_id
        )
    table.compact(before=2)
    assert (table.snapshots.finished(), table.changes.finished()) == ([0, 2], [2])
    assert sorted(collect_rows(table.read())) == [(1, "earlier run"), (2, "version 2")]

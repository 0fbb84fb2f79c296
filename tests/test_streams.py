"""Streaming jobs must produce the same final result regardless of arrival order, batching and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from namesift.sources.stored import COMPACTION_SETTING, BatchTable
from namesift.streaming.bursts import BadNameBursts
from namesift.streaming.follow_up import CorrectionQueue, ReviewDelays
from namesift.streaming.job import LARGE_STATE_SETTINGS
from namesift.streaming.monitors import HourlyCategories
from tests.support import arrow_table, timestamp_at, recorded_plans, collect_rows


class StreamHarness:
    """Write input files to a source folder and process them with a new job instance on each run."""

    def __init__(self, spark, job_class, folder: Path):
        self.spark, self.kind = spark, job_class
        self.inbox = folder / "inbox"
        self.output = folder / "output"

    def deliver(self, table_name, rows):
        folder = self.inbox / f"{table_name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        staging_path = folder / "_arriving"
        pq.write_table(arrow_table(table_name, rows), staging_path)
        staging_path.rename(folder / f"{len(list(folder.iterdir()))}.parquet")

    def job(self):
        return self.kind(self.spark, str(self.output))

    def run(self):
        job = self.job()
        return job.catch_up(*job.open_inputs(str(self.inbox), files_per_batch=1)).read()

    def lose_last_commit(self):
        """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
        for commits_dir in self.output.glob("checkpoints/*/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_per_record_state_uses_rocksdb_without_changing_session_config(spark, tmp_path):
    harness = StreamHarness(spark, HourlyCategories, tmp_path)
    harness.deliver("name_records", [(1, "Ida", 1, 1, timestamp_at(), timestamp_at())])
    harness.run()
    assert (
        "RocksDB"
        in (harness.output / "checkpoints" / "hours" / "offsets" / "0").read_text()
    )
    assert all(spark.conf.get(key, None) is None for key in LARGE_STATE_SETTINGS)


def test_bulk_duplicates_are_dropped_before_stateful_deduplication(spark, tmp_path):
    harness = StreamHarness(spark, HourlyCategories, tmp_path)
    harness.deliver(
        "name_records",
        [(i % 2, "Ida", 1, 1, timestamp_at(), timestamp_at()) for i in range(50_000)],
    )
    job = harness.job()
    [query] = job.start(*job.open_inputs(str(harness.inbox)), every="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    state_operators = {
        op.operatorName: op for op in query.recentProgress[0].stateOperators
    }
    assert state_operators["dedupe"].customMetrics["numDroppedDuplicateRows"] < 10
    assert collect_rows(job.read()) == [(timestamp_at(), "NORMAL", 2, 0)]


@pytest.mark.parametrize("kind", [BadNameBursts, ReviewDelays])
def test_micro_batch_scans_only_new_data(spark, setting, monkeypatch, tmp_path, kind):
    setting("spark.sql.shuffle.partitions", 1)
    setting("spark.sql.maxMetadataStringLength", 1000)
    harness = StreamHarness(spark, kind, tmp_path)
    listing_calls = []
    original_finished = BatchTable.finished
    for day in range(10):
        # Each input file also includes a late-arriving record dated to the first day.
        records = [
            (
                2 * day + is_late,
                "#",
                1,
                1,
                *[timestamp_at(days=day * (1 - is_late))] * 2,
            )
            for is_late in (0, 1)
        ]
        harness.deliver("name_records", records)
        harness.deliver(
            "name_reviews", [(day, 2 * day + 1, 1, None, timestamp_at(hours=1))]
        )
    monkeypatch.setattr(
        BatchTable,
        "finished",
        lambda self: listing_calls.append(self) or original_finished(self),
    )

    job = harness.job()
    with recorded_plans(spark) as plan_nodes:
        job.catch_up(*job.open_inputs(str(harness.inbox), files_per_batch=1))
    scans = [node for node in plan_nodes if node.startswith("FileScan")]
    # The table's batches are listed once per run, and the stored HIGH records are read downstream once.
    assert len(scans) >= 10 and len(listing_calls) <= 2
    assert len([scan for scan in scans if str(harness.output) in scan]) <= 1


def test_late_record_merges_two_bursts(spark, tmp_path):
    def create_bad_name_records(*minutes):
        return [
            (minute, "#", 1, 1, timestamp_at(minutes=minute), timestamp_at(days=1))
            for minute in minutes
        ]

    harness = StreamHarness(spark, BadNameBursts, tmp_path)
    harness.deliver("name_records", create_bad_name_records(0, 5, 15, 35, 36, 37))
    assert sorted(collect_rows(harness.run())) == [
        (1, timestamp_at(minutes=0), timestamp_at(minutes=15), 3, 7),
        (1, timestamp_at(minutes=35), timestamp_at(minutes=37), 3, 7),
    ]
    harness.deliver("name_records", create_bad_name_records(25, 5))
    assert collect_rows(harness.run()) == [
        (1, timestamp_at(minutes=0), timestamp_at(minutes=37), 7, 7)
    ]


def test_stale_correction_does_not_restore_erased_record(spark, setting, tmp_path):
    setting(COMPACTION_SETTING, 1)
    harness = StreamHarness(spark, CorrectionQueue, tmp_path)
    harness.deliver("name_records", [(1, "", 1, 1, None, timestamp_at())])
    harness.deliver(
        "name_corrections",
        [(1, 1, "erase", None, timestamp_at(days=2), timestamp_at(days=2))],
    )
    assert harness.run().collect() == []
    harness.deliver(
        "name_corrections",
        [(2, 1, "set", "#", timestamp_at(days=1), timestamp_at(days=3))],
    )
    assert harness.run().collect() == []
    harness.deliver(
        "name_corrections",
        [(0, 1, "set", None, timestamp_at(days=3), timestamp_at(days=3))],
    )
    assert collect_rows(harness.run()) == [(1, None, 10, 0)]


def test_matches_review_that_arrives_before_its_record(spark, tmp_path):
    harness = StreamHarness(spark, ReviewDelays, tmp_path)
    harness.deliver("name_records", [])
    harness.deliver("name_reviews", [(1, 9, None, None, timestamp_at(hours=72))])
    assert harness.run().collect() == []
    harness.deliver("name_records", [(8, "Ida Velt", 1, 1, None, timestamp_at())])
    harness.deliver("name_records", [(9, None, 1, 1, None, timestamp_at())])
    assert collect_rows(harness.run()) == [(9, 10, 1, timestamp_at(hours=72))]

"""Exact deduplication of documents streamed from Parquet files, using only native Spark operators.

The stream keeps one state entry per digest in RocksDB and never expires it, so duplicates are
detected however late they arrive. Entries store ids and row locators (file path and row index), not
text. On a digest match, the full content of the new rows is compared with that of the stored row.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namesift.functions.common import as_column
from namesift.llm.tables import read_documents
from namesift.llm.texts import WHITESPACE_PATTERN
from namesift.operators.joins import Lookup
from namesift.sources.stored import BatchTable
from namesift.sources.tables import literal_path, stream_files, table_path
from namesift.streaming.job import LARGE_STATE_SETTINGS, StreamJob, Writers
from namesift.workspace import unique_run_folder

_TEXTS_SCHEMA = "doc_id bigint, text string"
_LOCATOR_COLUMNS = ["file", "row"]

# Type of the `claim` column, a row's rank key. The row with the smallest key in a group is kept.
_RANK_KEY_TYPE = (
    "struct<brevity: int, no_id: boolean, doc_id: bigint, file: string, row: bigint>"
)

# Each batch's input rows, plus a state update (`group_size` set) for each duplicated digest in it.
_LEDGER_SCHEMA = (
    f"digest string, claim {_RANK_KEY_TYPE}, group_size bigint,"
    " first struct<arrived: timestamp, file: string, row: bigint>"
)


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace, treating null as an empty string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITESPACE_PATTERN, "")


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 bytes as lowercase hex."""
    return F.sha2(content, 256)


class ExactDedupStream(StreamJob):
    """Finds documents whose texts are equal after `normalise`, across all runs under `path`.

    Each duplicate group keeps the row with the most code points, breaking ties by smallest id,
    nulls last. Exactly one of several identical rows is kept. Null, empty and blank texts are
    treated as equal. Input files must not be moved, since row locators reference them. A weak
    `digest` is slower but never merges different texts. Texts are compared in full regardless of
    length, other columns are ignored, and empty files produce no rows.
    """

    settings = LARGE_STATE_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        normalise: Callable[[Column], Column] = without_white_space,
        digest: Callable[[Column], Column] = sha256,
    ):
        super().__init__(spark, path)
        self.normalise = normalise
        self.digest = digest
        self.ledger = BatchTable(spark, f"{path}/ledger", _LEDGER_SCHEMA)
        self.collisions = BatchTable(spark, f"{path}/collisions", "digest string")

    def open_inputs(
        self, data_dir: str, files_per_batch: int | None = None
    ) -> list[DataFrame]:
        """Stream the `documents` table in `data_dir`, which may be a file or a directory."""
        # An unmatched glob gives an empty stream, so validate the path with a batch read first.
        read_documents(self.spark, data_dir)
        return [self.open_files(table_path(data_dir, "{documents}"), files_per_batch)]

    def open_files(self, pattern: str, files_per_batch: int | None = None) -> DataFrame:
        """Open Parquet files with `doc_id` and `text` as a stream for `catch_up` or `start`."""
        return stream_files(self.spark, pattern, _TEXTS_SCHEMA, files_per_batch)

    def writers(self, input_df: DataFrame) -> Writers:
        negative_length = (-F.coalesce(F.length("text"), F.lit(0))).alias("brevity")
        is_null_id = F.col("doc_id").isNull().alias("no_id")
        records = _with_row_locator(input_df).select(
            self.digest(self.normalise(F.col("text"))).alias("digest"),
            F.struct(negative_length, is_null_id, "doc_id", *_LOCATOR_COLUMNS).alias(
                "claim"
            ),
        )
        # The aggregation and the ledger reuse this small shuffle, so texts are scanned only once.
        records = records.repartition("claim")
        occurrence = F.struct(
            F.current_timestamp().alias("arrived"), "claim.file", "claim.row"
        )
        state = (
            records.withColumn("seen", occurrence)
            .groupBy("digest")
            .agg(*_group_aggregates(), F.min("seen").alias("first"))
        )
        entries = records.unionByName(
            state.filter("group_size > 1"), allowMissingColumns=True
        )
        yield "digests", entries.writeStream.outputMode("update").foreachBatch(
            self._check_hits
        )

    def read(self) -> DataFrame:
        """Return the result for every row processed so far: `doc_id`, `keep_id` (the id of the
        retained row), `group_size`, `kept`, `digest`, and the locator columns `file` and `row`.
        """
        batch_ids = self.collisions.finished()
        records, state_updates = self._entries(batch_ids)
        # The rank key only decreases and the size only grows, so min and max give the latest state.
        latest_aggs = F.min("claim").alias("claim"), F.max("group_size").alias(
            "group_size"
        )
        results = _mark_duplicates(
            records, state_updates.groupBy("digest").agg(*latest_aggs), "digest"
        )

        collisions = self.collisions.read(batch_ids)
        if collisions.isEmpty():
            return results
        collisions = Lookup(
            collisions.distinct().withColumn("collided", F.lit(True)), ["digest"]
        )
        colliding = collisions.attach(records, "inner").select(
            "digest", "claim", *_locator_fields("claim")
        )
        colliding = self._with_content(colliding)
        content_groups = colliding.groupBy("content").agg(*_group_aggregates())
        non_colliding = (
            collisions.attach(results)
            .filter(F.col("collided").isNull())
            .drop("collided")
        )
        return non_colliding.unionByName(
            _mark_duplicates(colliding, content_groups, "content")
        )

    def _check_hits(self, entries: DataFrame, batch_id: int) -> None:
        """Write a batch and record hash collisions among each digest's new and first-seen rows."""
        self.ledger.write(entries, batch_id)
        records, state_updates = self._entries([batch_id])
        matches = Lookup(state_updates.select("digest"), ["digest"]).attach(
            records, "inner"
        )
        candidates = matches.select("digest", *_locator_fields("claim")).union(
            state_updates.select("digest", *_locator_fields("first"))
        )
        # Content is deduplicated map-side, so a large duplicate group does not skew a partition.
        variants = (
            self._with_content(candidates.distinct())
            .select("digest", "content")
            .distinct()
        )
        self.collisions.write(
            variants.groupBy("digest").count().filter("count > 1"), batch_id
        )

    def _entries(self, batch_ids: list[int]) -> tuple[DataFrame, DataFrame]:
        """Return the input rows of these batches and the state updates for duplicated digests."""
        entries = self.ledger.read(batch_ids)
        is_state = F.col("group_size").isNotNull()
        return entries.filter(~is_state).select("digest", "claim"), entries.filter(
            is_state
        )

    def _with_content(self, locators: DataFrame) -> DataFrame:
        """Add the normalized text for each row locator, reading only the referenced files."""
        locators = Lookup(locators, _LOCATOR_COLUMNS)
        paths = (
            unquote(row.file)
            for row in locators.rows.select("file").distinct().collect()
        )
        source_docs = self.spark.read.schema(_TEXTS_SCHEMA).parquet(
            *map(literal_path, paths)
        )
        joined = locators.attach_sparse(
            _with_row_locator(source_docs).drop("doc_id"), "inner"
        )
        return joined.withColumn("content", self.normalise(F.col("text"))).drop("text")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents with `ExactDedupStream`, leaving their columns unchanged.

    The rows are first staged in the shared directory so that each has a row locator.
    """
    spark = docs.sparkSession
    run_dir = unique_run_folder(spark, "exact-dedup")
    other_columns = F.struct(
        *(as_column(name) for name in docs.drop("text").columns)
    ).alias("others")
    input_df = docs.select(F.col("doc_id").cast("long"), "text", other_columns)
    input_df.write.parquet(f"{run_dir}/input")

    staging_path = literal_path(f"{run_dir}/input")
    job = ExactDedupStream(spark, run_dir)
    # All files are processed in a single batch, so executors can unload the state store on commit.
    job.settings = {
        **job.settings,
        "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    }
    results = job.catch_up(
        job.open_files(staging_path, files_per_batch=2**31 - 1)
    ).read()
    duplicates = Lookup(
        results.filter(~F.col("kept")).select(*_LOCATOR_COLUMNS, "kept"),
        _LOCATOR_COLUMNS,
    )
    staged = _with_row_locator(spark.read.schema(input_df.schema).parquet(staging_path))
    deduplicated = (
        duplicates.attach_sparse(staged)
        .filter(F.col("kept").isNull())
        .select("others.*", "text")
    )
    return deduplicated.select(*map(as_column, docs.columns))


def _with_row_locator(df: DataFrame) -> DataFrame:
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return df.select("*", file_path.alias("file"), row_index.alias("row"))


def _locator_fields(struct_name: str) -> list[str]:
    return [f"{struct_name}.{field}" for field in _LOCATOR_COLUMNS]


def _group_aggregates() -> list[Column]:
    return [F.min("claim").alias("claim"), F.count("*").alias("group_size")]


def _mark_duplicates(df: DataFrame, groups: DataFrame, join_key: str) -> DataFrame:
    """Join rows to their duplicate groups and flag those to keep. Unmatched rows are unique."""
    groups = Lookup(groups.withColumnRenamed("claim", "winner"), [join_key])
    best_rank_key = F.coalesce("winner", "claim")
    return groups.attach(df).select(
        "claim.doc_id",
        best_rank_key.doc_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (best_rank_key == F.col("claim")).alias("kept"),
        "digest",
        *_locator_fields("claim"),
    )

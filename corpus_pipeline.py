"""Convert raw documents to token ids: quality filter, exact and near dedup, mix and tokenize.

Each stage consumes the output of the previous one. All but the last preserve the input columns,
including any extra ones, and an empty input produces an empty output.

    spark-submit corpus_pipeline.py <folder with documents.parquet> <new output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from namesift.llm.exact_dedup import drop_exact_duplicates
from namesift.llm.mixing import mix_sources
from namesift.llm.quality import drop_low_quality
from namesift.llm.queries import TRAINING_MIXTURE, tokenize
from namesift.llm.simhash import drop_near_duplicates
from namesift.llm.tables import read_documents
from namesift.session import build_session
from namesift.sources.tables import literal_path
from namesift.workspace import unique_run_folder

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null texts) or repetitive."""
    _set_default_arrow_batch_size(spark)
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id.

    Null text is treated as empty, null ids sort last, and identical rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of near-duplicates.

    Texts without words form a single cluster, and identical rows collapse to one.
    """
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its mixture target."""
    return mix_sources(docs, TRAINING_MIXTURE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, with digests for round-trip verification. Null text yields no tokens."""
    _set_default_arrow_batch_size(spark)
    return tokenize(docs)


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size from 64 MB to 4 MB unless the session already sets it.

    Tasks process 1 MB at a time anyway, and each holds several off-heap copies of a batch.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "4m")


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", near_dedup),
    ("mix_sources", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to the shared folder."""
    run_folder = unique_run_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{run_folder}/{name}")
        docs = spark.read.schema(result.schema).parquet(
            literal_path(f"{run_folder}/{name}")
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Queries that run each operator on a full corpus table and return its results or their digests."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesift.functions.common import null_as_false
from namesift.llm.bpe import BytePairTokenizer
from namesift.llm.exact_dedup import ExactDedupStream
from namesift.llm.extraction import extract_main_text
from namesift.llm.language import LanguageIdentifier
from namesift.llm.mixing import Mixture, count_copies, round_robin_weights
from namesift.llm.quality import measure_quality
from namesift.llm.sharding import assign_shards, text_size
from namesift.llm.simhash import near_duplicate_components
from namesift.llm.substring_dedup import remove_repeated_passages
from namesift.llm.tables import read_documents, read_pages
from namesift.llm.texts import encode_utf8, split_words
from namesift.llm.warc import index_captures, read_warc, write_warc
from namesift.workspace import unique_run_folder

SHARDS = 8
TRAINING_MIXTURE = Mixture(round_robin_weights([3, 1, 2]), epochs=1.5, max_epochs=2)
RANK_FILE = "byte_bpe_50k.tiktoken"


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_pages(spark, data_dir))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter."""
    return measure_quality(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "covered_fraction", "longest_repeat"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus from training.

    `lang_pred` is the closest language; `detected_lang` rejects low-margin predictions.
    """
    held_out = null_as_false(F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    identifier = LanguageIdentifier.fit(docs.filter(~F.col("held_out")))
    return identifier.predict(docs).select(
        "doc_id",
        "held_out",
        F.col("closest_lang").alias("lang_pred"),
        F.col("margin").alias("score"),
        "detected_lang",
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of roughly equal byte size."""
    return assign_shards(
        read_documents(spark, data_dir).select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        text_size().alias("size"),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    copy_counts = count_copies(read_documents(spark, data_dir), TRAINING_MIXTURE)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep per group."""
    job = ExactDedupStream(spark, unique_run_folder(spark, "exact-dedup"))
    results = job.catch_up(*job.open_inputs(data_dir)).read()
    digest = F.col("digest").alias("text_sha256")
    return results.select("doc_id", "keep_id", "group_size", "kept", digest)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize(read_documents(spark, data_dir)).drop("packed_ids")


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize each row and return `doc_id`, `n_tokens`, two round-trip digests and `packed_ids`.

    The vocabulary is loaded from `RANK_FILE` in `tokenizer_dir`, which defaults to the
    TOKENIZER_DIR environment variable. Null text yields no tokens. Duplicate rows are preserved.
    """
    rank_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    tokens = BytePairTokenizer.from_rank_file(rank_path).round_trip("text")
    return docs.select("doc_id", tokens.alias("tokens")).select(
        "doc_id",
        (F.octet_length("tokens.packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.packed_ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
        "tokens.packed_ids",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files with deduplicated payloads and read back each page's record."""
    archives = write_warc(read_pages(spark, data_dir), unique_run_folder(spark, "warc"))
    return index_captures(read_warc(archives)).drop("url")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    components = near_duplicate_components(read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words substring deduplication removes from each document and hash the rest."""
    deduped_df = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduped_df.withColumn("kept_words", split_words("kept_text")).select(
        "doc_id",
        (F.size("kept_words") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept_words", " "), 256).alias("kept_sha256"),
    )

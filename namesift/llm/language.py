"""Compression-based language identification.

A text compresses best with a dictionary of its own language. Each language's dictionary is raw
sample text, which Zstandard treats as history preceding the input.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesift.functions.common import uniform_hash
from namesift.llm.texts import map_texts
from namesift.operators.joins import Lookup
from namesift.sources.tables import literal_path, create_small_df

UNDETERMINED = "und"

# Every task holds all dictionaries in memory, so fitting more languages than this raises an error.
MAX_LANGUAGES = 500

# Compress in blocks; otherwise a long text would match itself instead of the dictionary.
BLOCK_BYTES = 1024
COMPRESSION_LEVEL = 5

_LETTER = r"\p{L}"
_MODEL_SCHEMA = "rank int, lang string, content binary"

# Digits and ASCII punctuation, except for the marks common in ordinary prose.
_NOISE = (string.digits + string.punctuation).encode().translate(None, b"',-.")


@dataclass(frozen=True)
class LanguageIdentifier:
    """Classifier with one raw-content dictionary per language, most frequent language first."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        samples: int = 256,
        sample_chars: int = 1024,
        seed: int = 0,
    ) -> LanguageIdentifier:
        """Build a dictionary for each `lang` from excerpts of its `text` values.

        Samples up to `samples` distinct excerpts per language, each up to `sample_chars` code
        points from a random offset in a random text. Sampling is deterministic on text content, and
        duplicate texts count once. Rows with no language or no letters are ignored.
        """
        valid_docs = (
            labelled_docs.select("lang", "text")
            .dropna()
            .filter(F.col("text").rlike(_LETTER))
        )
        valid_docs = valid_docs.withColumn("draw", uniform_hash(F.lit(seed), "text"))
        lang_counts = valid_docs.groupBy("lang").agg(
            F.approx_count_distinct("draw").alias("texts")
        )
        lang_counts = Lookup(lang_counts, ["lang"])
        if lang_counts.row_count > MAX_LANGUAGES:
            raise ValueError(
                f"{lang_counts.row_count} languages are more than {MAX_LANGUAGES}"
            )

        # Downsample to about twice the sample size so a dominant language cannot skew the shuffle.
        sampled = lang_counts.attach(valid_docs, "inner").filter(
            F.col("draw") * F.col("texts") < 2 * samples
        )
        max_offset = F.greatest(F.length("text") - sample_chars, F.lit(0))
        start = (uniform_hash("draw") * max_offset).cast("int") + 1
        excerpt = F.struct(
            "draw", F.substring("text", start, sample_chars).alias("text")
        )
        excerpts = F.slice(F.sort_array(F.collect_set(excerpt)), 1, samples)
        contents = sampled.groupBy(-F.col("texts"), "lang").agg(
            F.array_join(excerpts["text"], " ")
        )
        return cls(
            {
                lang: _normalize_text(content)
                for _, lang, content in sorted(contents.collect())
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageIdentifier:
        """Load a model written by `save`."""
        rows = spark.read.schema(_MODEL_SCHEMA).parquet(literal_path(path)).collect()
        return cls({lang: bytes(content) for _, lang, content in sorted(rows)})

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the dictionaries to a new Parquet directory."""
        rows = [(rank, *entry) for rank, entry in enumerate(self.dictionaries.items())]
        create_small_df(spark, rows, _MODEL_SCHEMA).write.parquet(path)

    def predict(self, docs: DataFrame, min_margin: float = 0.02) -> DataFrame:
        """Add language prediction columns based on each row's full `text`.

        `closest_lang` is the language with the smallest compressed size; ties go to the more
        frequent language. `margin`, from 0 to 1, is the fraction of bytes saved over the runner-up,
        which may be the no-dictionary baseline. `detected_lang` is `closest_lang` if the margin is
        at least `min_margin`, and `und` otherwise.

        If a text is null or has no letters, or the model has no dictionaries, both language columns
        are `und` and the margin is 0. Rows, including duplicates, are classified independently and
        without truncation, and empty input produces no rows. Only `text` is read; existing columns
        with the output names are overwritten.
        """
        classifier_factory = partial(_make_classifier, self.dictionaries)
        prediction = map_texts("text", classifier_factory, "lang string, margin double")
        detected_lang = F.when(
            prediction.margin >= min_margin, prediction.lang
        ).otherwise(UNDETERMINED)
        return docs.withColumns(
            {
                "closest_lang": prediction.lang,
                "margin": prediction.margin,
                "detected_lang": detected_lang,
            }
        )


def _make_classifier(
    dictionaries: Mapping[str, bytes],
) -> Callable[[pa.Array], pa.StructArray]:
    languages = list(dictionaries)
    compressors = [
        *(_make_compressor(dictionaries[lang]) for lang in languages),
        _make_compressor(b""),
    ]
    has_letter = regex.compile(_LETTER).search

    def classify(raw: bytes) -> tuple[str, float]:
        text = raw.decode(errors="replace")
        if not (languages and has_letter(text)):
            return UNDETERMINED, 0.0
        data = _normalize_text(text)
        blocks = [
            data[offset : offset + BLOCK_BYTES]
            for offset in range(0, len(data), BLOCK_BYTES)
        ]
        sizes = [
            sum(map(len, map(compressor.compress, blocks)))
            for compressor in compressors
        ]
        best_index = int(np.argmin(sizes[:-1]))
        best_size = sizes.pop(best_index)
        return languages[best_index], max(0.0, 1 - best_size / min(sizes))

    result_type = pa.struct([("lang", pa.string()), ("margin", pa.float64())])
    return lambda texts: pa.array(map(classify, texts.to_pylist()), result_type)


def _normalize_text(text: str) -> bytes:
    """Normalize case and whitespace and strip `_NOISE`, as these carry little language signal."""
    return b" ".join(text.lower().encode().translate(None, _NOISE).split())


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor with minimal frame overhead, so output size mostly reflects content."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=BLOCK_BYTES,
        dict_size=len(dictionary),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=parameters)

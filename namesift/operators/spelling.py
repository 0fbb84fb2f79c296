"""Resolve rare spellings to their likely canonical spelling through chains of single edits.

Two spellings have edit distance 1 if and only if they share a pattern with a single wildcard that
matches zero or one character: "meyer", "meier" and "meer" all match "me*er". Only a pattern's most
frequent spelling can be a parent, so each pattern is aggregated to that spelling, which avoids
pairwise comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesift.functions.names import name_key, name_trimmed
from namesift.operators.joins import Lookup
from namesift.validation import require_string_columns
from namesift.workspace import reliable_checkpoint

# Shorter spellings are one edit away from too many unrelated names.
MIN_LENGTH = 4

# Minimum ratio of parent frequency to variant frequency. This also prevents cycles.
PARENT_FACTOR = 2

# Patterns are generated per block, so long free text is not copied in full for every character.
BLOCK_LENGTH = 256


def spelling_variant_roots(df: DataFrame, column: str = "last_name") -> DataFrame:
    """Return each lower-cased `spelling` with its count `n`, `parent`, `root` and `depth`."""
    require_string_columns(df, column)
    counts = (
        df.filter(name_trimmed(column) != "")
        .groupBy(name_key(column).alias("spelling"))
        .agg(F.count("*").alias("n"))
    )
    # Assign ids in descending frequency order, so the best parent has the lowest id.
    ranked = counts.orderBy(F.desc("n"), "spelling")
    spellings = reliable_checkpoint(
        ranked.withColumn("id", F.monotonically_increasing_id())
    )

    links = _resolve_roots(_parent_links(_drop_isolated_long_texts(spellings)))
    spelling_lookup = spellings.filter(F.col("n") >= PARENT_FACTOR).select(
        "id", "spelling"
    )
    spelling_lookup = Lookup(spelling_lookup.toDF("target", "text"), ["target"])
    for link_column in ("parent", "root"):
        resolved = spelling_lookup.attach(
            links.withColumnRenamed(link_column, "target"), "inner"
        )
        links = resolved.drop("target").withColumnRenamed("text", link_column)
    return spellings.join(links, "id", "left").select(
        "spelling",
        "n",
        "parent",
        F.coalesce("root", "spelling").alias("root"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
    )


def _drop_isolated_long_texts(spellings: DataFrame) -> DataFrame:
    """Drop very long strings that cannot have a neighbour, as their patterns are expensive.

    A single edit cannot change both the first and the last block of such a string, so any
    neighbour at edit distance 1 must share its prefix or suffix block.
    """
    length = F.length("spelling")
    if spellings.filter(length > 2 * BLOCK_LENGTH).isEmpty():
        return spellings
    affixes = F.array(
        F.left("spelling", F.lit(BLOCK_LENGTH)),
        F.right("spelling", F.lit(BLOCK_LENGTH)),
    )
    unique_affixes = (
        spellings.filter(length >= 2 * BLOCK_LENGTH)
        .select(
            "id", length.alias("length"), F.posexplode(affixes).alias("side", "end")
        )
        .groupBy("side", "end")
        .agg(
            F.count("*").alias("texts"),
            F.min("id").alias("id"),
            F.min("length").alias("length"),
        )
        .filter((F.col("texts") == 1) & (F.col("length") > 2 * BLOCK_LENGTH))
    )
    isolated = unique_affixes.groupBy("id").count().filter(F.col("count") == 2)
    return reliable_checkpoint(spellings.join(isolated, "id", "left_anti"))


def _wildcard_patterns(spellings: DataFrame) -> DataFrame:
    """Return `id`, `n` and a 128-bit hash (`high`, `low`) for each pattern a spelling matches."""
    spelling, inserts, start, block_text, offset = (
        F.col(name) for name in ("spelling", "inserts", "start", "piece", "offset")
    )
    # The wildcard either replaces a character or is inserted, which lengthens the pattern by one.
    last_position = F.length(spelling) + inserts - 1
    head = F.left(spelling, start)
    tail = F.substr(spelling, start + BLOCK_LENGTH - inserts + 1)
    blocks = (
        spellings.filter(F.length(spelling) >= MIN_LENGTH)
        .withColumn("inserts", F.explode(F.lit([0, 1])))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_position, F.lit(BLOCK_LENGTH)))
        )
        .select(
            "id",
            "n",
            inserts,
            F.substr(spelling, start + 1, BLOCK_LENGTH - inserts).alias("piece"),
            F.xxhash64(F.lit("high"), head, tail).alias("high"),
            F.xxhash64(F.lit("low"), head, tail).alias("low"),
        )
    )
    offsets = F.explode(F.sequence(F.lit(0), F.length(block_text) + inserts - 1))
    prefix = F.left(block_text, offset)
    suffix = F.substr(block_text, offset + 2 - inserts)
    hash_columns = (
        F.xxhash64(name, prefix, suffix).alias(name) for name in ("high", "low")
    )
    return blocks.withColumn("offset", offsets).select("id", "n", *hash_columns)


def _parent_links(spellings: DataFrame) -> DataFrame:
    """Return `id` and `parent` for each spelling that has a parent.

    A pattern has at most one spelling per character of the alphabet, so the join has no hot key.
    Spark's size estimate ignores the fan-out from spellings to patterns, so a sort-merge join hint
    is needed to prevent a broadcast.
    """
    parent_candidates = (
        _wildcard_patterns(spellings.filter(F.col("n") >= PARENT_FACTOR))
        .groupBy("high", "low")
        .agg(F.min("id").alias("leader"), F.max("n").alias("leader_n"))
    )
    return (
        _wildcard_patterns(spellings)
        .join(parent_candidates.hint("merge"), ["high", "low"])
        .filter(F.col("leader_n") >= F.col("n") * PARENT_FACTOR)
        .groupBy("id")
        .agg(F.min("leader").alias("parent"))
    )


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Add `root` and `depth` by pointer jumping, which doubles the hops covered per iteration."""
    links = reliable_checkpoint(
        parents.withColumns({"root": F.col("parent"), "depth": F.lit(1)})
    )
    while True:
        next_hops = links.select("id", "root", "depth").toDF(
            "root", "next_root", "further"
        )
        # Restrict the lookup to spellings referenced as a root, a small fraction of the total.
        next_hops = Lookup(
            next_hops.join(links.select("root").distinct(), "root", "left_semi"),
            ["root"],
        )
        if next_hops.row_count == 0:
            return links
        links = reliable_checkpoint(
            next_hops.attach(links).select(
                "id",
                "parent",
                F.coalesce("next_root", "root").alias("root"),
                (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth"),
            )
        )

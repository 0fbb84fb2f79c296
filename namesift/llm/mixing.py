"""Weighted mixing of data sources, with a cap on the number of epochs per source.

Sizes are word counts. `source_sizes` computes the size of each source, `water_fill` converts
weights to target sizes, `count_copies` samples whole documents to meet the targets, and
`mix_sources` runs all three steps.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesift.llm.texts import split_words
from namesift.operators.joins import Lookup
from namesift.operators.rows import with_running_totals
from namesift.sources.tables import create_small_df
from namesift.workspace import reliable_checkpoint

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Mixture:
    """Mixing configuration. The budget is `epochs` times the total word count, with each source
    capped at `max_epochs` times its own size. `seed` controls sampling for fractional epochs.
    """

    weighting: Weighting
    epochs: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using `default` for unlisted sources."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_small_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        weighted = Lookup(weights_df, ["source"], null_is_key=True).attach(sources)
        return weighted.fillna(default, "weight")

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_totals(
            sources, [F.asc_nulls_last("source")], {"rank": F.lit(1)}
        )
        weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([*map(float, weights)])[weight_index]
        ).drop("rank")

    return assign_weights


def source_sizes(doc_sizes: DataFrame) -> DataFrame:
    """Sum `size` by `source` as `source_size`. Null is treated as its own source."""
    return doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def water_fill(sources: DataFrame, epochs: float, max_epochs: float) -> DataFrame:
    """Add each source's `target` size, computed from its `source_size` and `weight`.

    The budget is allocated in proportion to weight. Sources over their cap are clamped and the
    excess is redistributed until none exceeds its cap. If the caps sum to less than the budget,
    every source gets its cap. Sources with a null or non-positive weight get a target of 0.
    """
    sources = reliable_checkpoint(sources)
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    budget = epochs * (sources.agg(F.sum("source_size")).first()[0] or 0)
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        totals = F.sum(F.when(is_capped, cap).otherwise(0)), F.sum(
            F.when(~is_capped, weight)
        )
        capped_size, uncapped_weight = sources.filter(weight > 0).agg(*totals).first()
        if (
            not uncapped_weight
            or (next_scale := (budget - capped_size) / uncapped_weight) <= scale
        ):
            break
        scale = next_scale
    target = F.when(weight > 0, F.least(cap, weight * scale)).otherwise(0.0)
    return sources.withColumn("target", target)


def count_copies(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size`, `source_size`, `target` and number of `copies`.

    Every document gets one copy per full epoch of its source. For the remaining fractional epoch,
    documents get an extra copy in seeded random order as long as that moves the source closer to
    its target, so the target is missed by at most half a document.

    Null text has size 0, and sources with no words are excluded from the mix. Duplicate rows all
    count and are sampled together. The result is independent of row order and partitioning. Texts
    are counted in full, other columns are ignored, and empty input produces no rows.
    """
    doc_sizes = reliable_checkpoint(docs.select("doc_id", *_sizing_columns(mixture)))
    with_counts = _with_copy_counts(doc_sizes, _build_sampling_plan(doc_sizes, mixture))
    return with_counts.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row the number of times given by `count_copies`, with its columns unchanged."""
    plan = _build_sampling_plan(
        reliable_checkpoint(docs.select(*_sizing_columns(mixture))), mixture
    )
    with_counts = _with_copy_counts(
        docs.select(F.struct("*").alias("row"), "source", _sampling_hash(mixture)), plan
    )
    return with_counts.select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")


def _sampling_hash(mixture: Mixture) -> Column:
    return F.xxhash64(F.lit(mixture.seed), "doc_id", "text").alias("draw")


def _sizing_columns(mixture: Mixture) -> list[Column]:
    return [
        F.col("source"),
        F.size(split_words("text")).cast("long").alias("size"),
        _sampling_hash(mixture),
    ]


def _build_sampling_plan(doc_sizes: DataFrame, mixture: Mixture) -> Lookup:
    """Compute each source's size, target, full epochs and hash threshold for an extra copy."""
    sources = mixture.weighting(reliable_checkpoint(source_sizes(doc_sizes)))
    sources = water_fill(sources, mixture.epochs, mixture.max_epochs)
    whole_epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    sources = sources.withColumn("whole_epochs", whole_epochs)

    # Use one global running total, which is computed in parallel even if source sizes are skewed.
    sources = with_running_totals(
        sources, ["source"], {"source_end": F.col("source_size")}
    )
    sources = Lookup(sources, ["source"], null_is_key=True)
    hash_groups = doc_sizes.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    hash_groups = sources.attach(
        with_running_totals(hash_groups, ["source", "draw"], {"end": F.col("size")})
    )

    midpoint = (
        F.col("end") - (F.col("source_end") - F.col("source_size")) - F.col("size") / 2
    )
    remainder = F.col("target") - F.col("whole_epochs") * F.col("source_size")
    hash_threshold = F.max(F.when(midpoint < remainder, F.col("draw"))).alias(
        "last_draw"
    )
    plan = hash_groups.groupBy("source", "source_size", "target", "whole_epochs").agg(
        hash_threshold
    )
    return Lookup(plan, ["source"], null_is_key=True)


def _with_copy_counts(df: DataFrame, plan: Lookup) -> DataFrame:
    extra_copy = F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)
    return plan.attach(df).withColumn(
        "copies", (F.col("whole_epochs") + extra_copy).cast("int")
    )

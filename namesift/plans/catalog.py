"""Catalog for looking up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from namesift.plans import (
    accounts,
    features,
    jobs,
    learned,
    lengths,
    listings,
    monitoring,
    parts,
    profiles,
    reviews,
    scores,
    streams,
    writing,
)

Plan = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    jobs,
    features,
    profiles,
    scores,
    listings,
    parts,
    lengths,
    accounts,
    writing,
    monitoring,
    reviews,
    learned,
    streams,
)


def all_plans() -> dict[str, Plan]:
    """Return all queries keyed by name, in topic order."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_plan_sql(plan: Plan) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)

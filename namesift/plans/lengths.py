"""Statistics, distributions and outliers of name lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesift.functions.parts import FIRST_AND_LAST, NAME_PARTS
from namesift.operators import clipping, distributions, outliers, profile
from namesift.operators.features import name_features, non_empty_names
from namesift.operators.joins import with_source
from namesift.plans import sql
from namesift.sources.tables import read_table, read_tables


def name_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and mean length of non-empty free-form names."""
    return profile.name_length_stats(
        name_features(read_table(spark, data_dir, "name_records"))
    )


NAME_LENGTH_STATS_SQL = f"""
SELECT min(name_length) AS min_length, max(name_length) AS max_length,
    avg(name_length) AS avg_length
FROM {sql.ROWS_WITH_FEATURES} WHERE NOT is_empty"""


def outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, standard deviation and upper outlier bound of first and last name lengths."""
    return outliers.outlier_bounds(read_table(spark, data_dir, "people"))


OUTLIER_BOUNDS_SQL = f"""
SELECT avg(length(first_name)) AS first_name_avg,
    stddev_samp(length(first_name)) AS first_name_stddev,
    {sql.length_bound("first_name")} AS first_name_bound,
    avg(length(last_name)) AS last_name_avg,
    stddev_samp(length(last_name)) AS last_name_stddev,
    {sql.length_bound("last_name")} AS last_name_bound
FROM people"""


def part_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of first and last name lengths."""
    return outliers.part_length_stats(read_table(spark, data_dir, "people"))


PART_LENGTH_STATS_SQL = f"""
SELECT * EXCLUDE (first_name_bound, last_name_bound) FROM ({OUTLIER_BOUNDS_SQL})"""


def length_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct first and last name pairs in which either exceeds its length bound."""
    return outliers.length_outliers(read_table(spark, data_dir, "people"))


_LENGTHS_SQL = """CAST(length(first_name) AS INT) AS first_name_length,
    CAST(length(last_name) AS INT) AS last_name_length"""
LENGTH_OUTLIERS_SQL = f"""
WITH bounds AS ({OUTLIER_BOUNDS_SQL})
SELECT DISTINCT first_name, last_name, {_LENGTHS_SQL} FROM people
WHERE length(first_name) > (SELECT first_name_bound FROM bounds)
    OR length(last_name) > (SELECT last_name_bound FROM bounds)"""


def market_length_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people with unusually long names using per-market bounds, as length varies by script."""
    people = with_source(
        *read_tables(spark, data_dir, "people", "name_sources"), "market"
    )
    stat_columns = (
        f"{part}_{stat}" for stat in ("length", "bound") for part in FIRST_AND_LAST
    )
    outliers_df = outliers.grouped_length_outliers(people, ["market"])
    return outliers_df.select("person_id", "market", *stat_columns)


MARKET_LENGTH_OUTLIERS_SQL = f"""
WITH placed AS (SELECT * FROM people LEFT JOIN name_sources USING (source_id))
SELECT person_id, placed.market, {_LENGTHS_SQL}, first_name_bound, last_name_bound
FROM placed JOIN (
    SELECT market, {sql.length_bound("first_name")} AS first_name_bound,
        {sql.length_bound("last_name")} AS last_name_bound
    FROM placed GROUP BY market) AS bounds ON placed.market IS NOT DISTINCT FROM bounds.market
WHERE length(first_name) > first_name_bound OR length(last_name) > last_name_bound"""


def two_sided_length_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unusually long or short values in all three name columns, with their z-scores."""
    return outliers.two_sided_length_outliers(
        read_table(spark, data_dir, "people"), "person_id"
    )


_STACKED_PARTS_SQL = " UNION ALL ".join(
    f"""SELECT person_id, '{part}' AS column_name, {part} AS name,
        CAST(length({part}) AS INT) AS name_length FROM people""" for part in NAME_PARTS
)
TWO_SIDED_LENGTH_OUTLIERS_SQL = f"""
WITH stacked AS ({_STACKED_PARTS_SQL})
SELECT person_id, column_name, name, name_length, if(name_length > mean, 'long', 'short') AS side,
    (name_length - mean) / deviation AS z_score
FROM stacked JOIN (
    SELECT column_name, avg(name_length) AS mean, stddev_samp(name_length) AS deviation
    FROM stacked GROUP BY 1) USING (column_name)
WHERE deviation > 0 AND abs(name_length - mean) > 2 * deviation"""


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of first name lengths for plotting, including empty bins."""
    counts = distributions.value_length_counts(
        read_table(spark, data_dir, "people"), "first_name"
    )
    return distributions.length_histogram(counts)


LENGTH_HISTOGRAM_SQL = """
SELECT CAST(bin AS INT) AS length, count(first_name) AS n
FROM (SELECT unnest(generate_series(min(length(first_name)), max(length(first_name)))) AS bin
    FROM people)
LEFT JOIN people ON length(first_name) = bin GROUP BY bin"""


def length_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate to overlay on the histogram of first name lengths."""
    counts = distributions.value_length_counts(
        read_table(spark, data_dir, "people"), "first_name"
    )
    return distributions.length_density(counts)


LENGTH_DENSITY_SQL = """
WITH lengths AS (SELECT length(first_name) AS len FROM people WHERE first_name IS NOT NULL),
kernels AS (
    SELECT len, min(len) OVER () AS low, max(len) OVER () AS high,
        stddev_samp(len) OVER () * pow(count(*) OVER (), -0.2) AS h,
        unnest(range(200)) AS grid_index
    FROM lengths),
curve AS (
    SELECT grid_index, x, sum(exp(-pow((x - len) / h, 2) / 2) / sqrt(2 * pi()) / h) AS height
    FROM (SELECT *, low + (high - low)::DOUBLE * grid_index / 199 AS x FROM kernels)
    WHERE high > low GROUP BY ALL)
SELECT CAST(grid_index AS INT) AS grid_index, x, if(height < 1e-9, 0, height) AS smoothed_count
FROM curve"""


def script_length_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact length quartiles and IQR outlier counts per script, robust to extremes."""
    features = name_features(read_table(spark, data_dir, "name_records"))
    return distributions.script_length_fences(features)


SCRIPT_LENGTH_FENCES_SQL = f"""
WITH sorted AS (
    SELECT CASE WHEN has_chinese THEN 'chinese' WHEN has_arabic THEN 'arabic'
            WHEN has_cyrillic THEN 'cyrillic' ELSE 'other' END AS script,
        count(*) AS n, list(name_length ORDER BY name_length) AS lengths
    FROM {sql.ROWS_WITH_FEATURES} WHERE NOT is_empty GROUP BY 1)
SELECT script, n, p25, p50, p75, p99,
    len(list_filter(lengths, lambda l: l < p25 - 1.5 * (p75 - p25))) AS short_n,
    len(list_filter(lengths, lambda l: l > p75 + 1.5 * (p75 - p25))) AS long_n
FROM (
    SELECT *, lengths[(n * 25 + 99) // 100] AS p25, lengths[(n * 50 + 99) // 100] AS p50,
        lengths[(n * 75 + 99) // 100] AS p75, lengths[(n * 99 + 99) // 100] AS p99
    FROM sorted)"""


def approx_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute name length percentiles per source, for sizing fields and setting thresholds.

    The results are exact, because counting each length is cheaper than any quantile sketch.
    """
    names = non_empty_names(read_table(spark, data_dir, "name_records"))
    counts = distributions.length_counts(names, "name_length", ["source_id"])
    return distributions.length_percentiles(counts, ["source_id"])


APPROX_LENGTH_PERCENTILES_SQL = f"""
SELECT source_id, percentile, n, lengths[(n * percentile + 99) // 100] AS name_length
FROM (
    SELECT source_id, count(*) AS n, list(name_length ORDER BY name_length) AS lengths,
        unnest([1, 25, 50, 75, 99]) AS percentile
    FROM {sql.ROWS_WITH_FEATURES} WHERE NOT is_empty GROUP BY source_id)"""


def clipped_length_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each name column's outlier bound after sigma clipping removes extreme values."""
    return clipping.clipped_length_bounds(read_table(spark, data_dir, "people"))


# One row per group in `lengths` and clipping pass. Iteration stops when a pass drops no rows.
_PASSES_SQL = """passes AS (
    SELECT grp, 1 AS pass, count(len) AS n, avg(len) AS mean, max(len) AS longest,
        avg(len) + 2 * stddev_samp(len) AS bound
    FROM lengths GROUP BY grp
    UNION ALL
    SELECT p.grp, pass + 1, count(len), avg(len), max(len), avg(len) + 2 * stddev_samp(len)
    FROM passes AS p JOIN lengths AS l ON l.grp IS NOT DISTINCT FROM p.grp
    WHERE longest > bound + 1e-9 AND len <= bound + 1e-9 GROUP BY p.grp, pass)"""
CLIPPED_LENGTH_BOUNDS_SQL = f"""
WITH RECURSIVE lengths AS (
    SELECT * FROM (
        SELECT column_name AS grp, name_length AS len FROM ({_STACKED_PARTS_SQL})
        UNION ALL SELECT unnest({list(NAME_PARTS)}), NULL)),
{_PASSES_SQL}
SELECT grp AS column_name, pass - 1 AS rounds, n AS kept_n,
    max(n) OVER (PARTITION BY grp) - n AS dropped_n, mean AS avg_length, bound,
    longest AS max_length
FROM passes QUALIFY pass = max(pass) OVER (PARTITION BY grp)"""


def clipped_source_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long free-form names by sigma clipping per source, with the pass that dropped each."""
    return clipping.clipped_source_outliers(read_table(spark, data_dir, "name_records"))


CLIPPED_SOURCE_OUTLIERS_SQL = f"""
WITH RECURSIVE lengths AS MATERIALIZED (
    SELECT record_id, source_id AS grp, name_length AS len
    FROM {sql.SCORED_RECORDS} WHERE NOT is_empty),
{_PASSES_SQL}
SELECT record_id, l.grp AS source_id, len AS name_length, pass AS dropped_round, bound
FROM lengths AS l JOIN passes AS p ON l.grp IS NOT DISTINCT FROM p.grp
WHERE len <= longest AND len > bound + 1e-9"""

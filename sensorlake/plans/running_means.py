"""Incremental country means, kept as running sums that support retracting revised facts."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from sensorlake.functions.exact import (
    MAX_EXACT_VALUE,
    fixed_point_parts_sql,
    rounded_quotient_sql,
)
from sensorlake.model import FACT_KEY, Tables
from sensorlake.plans.dashboard import MEAN_KEY
from sensorlake.plans.stored import denormalize_facts

_SUM_COLUMNS = ["n_facts", "wholes", "fractions", "n_huge", "huge_total"]


def build_ledger_entries(tables: Tables) -> DataFrame:
    """Return each fact's value with the grouping key of its mean. Facts must have a ``seq``."""
    return denormalize_facts(tables).select(
        *FACT_KEY, "seq", "country", "pollutant", "value"
    )


def corrections(new_entries: DataFrame, existing_entries: DataFrame) -> DataFrame:
    """Return new or newer entries with ``weight`` 1, and the entries they supersede with -1."""
    entry = struct("seq", "country", "pollutant", "value")
    return (
        new_entries.select(*FACT_KEY, entry.alias("now"))
        .join(
            existing_entries.groupBy(*FACT_KEY).agg(F.max(entry).alias("old")),
            FACT_KEY,
            "left",
        )
        .filter("old IS NULL OR now.seq > old.seq")
        .selectExpr(*FACT_KEY, "explode(map(1, now, -1, old)) AS (weight, entry)")
        .dropna(subset="entry")
        .select(*FACT_KEY, "entry.*", "weight")
    )


def compute_sum_terms(weighted_entries: DataFrame) -> DataFrame:
    """Compute each weighted entry's contribution to the running sums of its mean.

    Values too large to sum exactly are accumulated separately, so that retracting one leaves no
    rounding error in the exact sums.
    """
    exceeds_limit = f"abs(value) >= {MAX_EXACT_VALUE:e}"
    integer_part, fractional_part = fixed_point_parts_sql("value")
    return weighted_entries.selectExpr(
        *MEAN_KEY,
        "weight AS n_facts",
        f"IF({exceeds_limit}, 0, weight * {integer_part}) AS wholes",
        f"IF({exceeds_limit}, 0, weight * {fractional_part}) AS fractions",
        f"IF({exceeds_limit}, weight, 0) AS n_huge",
        f"IF({exceeds_limit}, weight * value, 0) AS huge_total",
    )


def aggregate_partial_sums(*partial_sums: DataFrame) -> DataFrame:
    """Merge sum terms or previous sums into totals and ``avg_value`` for each non-empty group."""
    mean_sql = f"""IF(
        n_huge = 0,
        {rounded_quotient_sql("wholes", "fractions", "n_facts")},
        round((huge_total + wholes + fractions / 1e6) / n_facts, 2)
    )"""
    return (
        reduce(
            DataFrame.union,
            (df.select(*MEAN_KEY, *_SUM_COLUMNS) for df in partial_sums),
        )
        .groupBy(*MEAN_KEY)
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .filter("n_facts > 0")
        .withColumn("avg_value", expr(mean_sql))
    )

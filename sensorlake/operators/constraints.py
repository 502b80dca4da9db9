"""Validate rows against table constraints, which Parquet doesn't enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from sensorlake.functions.exact import finite_or_null
from sensorlake.functions.numbers import is_missing_sql, parse_number
from sensorlake.model import TableSpec
from sensorlake.operators.joins import fits_broadcast, join_lookup
from sensorlake.operators.skew import estimate_num_partitions

# Struct column holding the raw input value, as a string, of every column that was cast.
RAW_VALUES_COLUMN = "given"


def cast_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast columns to their types in the table schema, keeping the raw values in ``given``.

    NaN, infinities and values that can't be cast become null.
    """
    target_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(spec.schema)
    }
    casts = {
        name: (
            parse_number(name)
            if target_types[name] == "double"
            else col(name).try_cast(target_types[name])
        )
        for name, dtype in df.dtypes
        if target_types.get(name, dtype) != dtype
    }
    if casts:
        raw_values = struct(*(col(name).cast("string").alias(name) for name in casts))
        df = df.withColumns({RAW_VALUES_COLUMN: raw_values, **casts})
    double_columns = [name for name in df.columns if target_types.get(name) == "double"]
    return (
        df.withColumns({name: finite_or_null(name) for name in double_columns})
        if double_columns
        else df
    )


def validate_rows(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``reasons``: each row's sorted, comma-separated violations, or an empty string if valid.

    Each reason is ``invalid_``, ``missing_``, ``range_``, ``too_long_`` or ``unknown_`` followed by
    the column name; ``invalid_`` means a value was supplied but failed to cast. ``parents`` maps
    names to the tables referenced by foreign keys. Columns absent from ``df`` aren't validated,
    except that an absent required column is reported as missing for new ids. In that case
    ``parents`` must also contain the target table, so that new ids can be identified.
    """
    violations, flagged_df = {}, df
    if set(spec.required) - set(df.columns):
        flagged_df = _flag_orphan_keys(df, "id", parents[spec.name])
    for column in spec.required:
        is_supplied = column in df.columns
        violations[f"missing_{column}"] = (
            f"{column} IS NULL" if is_supplied else "_unknown_id"
        )
    for column in (
        df.schema[RAW_VALUES_COLUMN].dataType.names
        if RAW_VALUES_COLUMN in df.columns
        else ()
    ):
        raw_is_missing = is_missing_sql(f"{RAW_VALUES_COLUMN}.{column}")
        violations[f"invalid_{column}"] = f"{column} IS NULL AND NOT {raw_is_missing}"
        if column in spec.required:
            violations[f"missing_{column}"] += f" AND {raw_is_missing}"

    for column in df.columns:
        if column in spec.max_ids:
            violations[f"range_{column}"] = (
                f"{column} NOT BETWEEN 0 AND {spec.max_ids[column]}"
            )
        if column in spec.max_lengths:
            violations[f"too_long_{column}"] = (
                f"length({column}) > {spec.max_lengths[column]}"
            )
        if column in spec.parents:
            flagged_df = _flag_orphan_keys(
                flagged_df, column, parents[spec.parents[column]]
            )
            out_of_range = violations.get(f"range_{column}", "false")
            violations[f"unknown_{column}"] = (
                f"_unknown_{column} AND NOT ({out_of_range})"
            )

    reasons_sql = ", ".join(
        f"IF({violations[reason]}, '{reason}', NULL)" for reason in sorted(violations)
    )
    return flagged_df.selectExpr(
        *df.columns, f"concat_ws(',', {reasons_sql}) AS reasons"
    )


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the validated rows that have no constraint violations."""
    return validated_df.filter("reasons = ''").drop("reasons", RAW_VALUES_COLUMN)


def get_rejected_rows(validated_df: DataFrame, table: str) -> DataFrame:
    """Return the rows that failed validation for ``table``, serialised as JSON for quarantine."""
    return validated_df.filter("reasons != ''").select(
        lit(table).alias("table"),
        "reasons",
        col("seq").cast("bigint"),
        to_json(struct(*validated_df.drop("reasons").columns)).alias("record"),
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its row count as ``n_rows``."""
    groups = df.repartition(estimate_num_partitions(df), *key).groupBy(*key)
    return groups.agg(count("*").alias("n_rows")).filter("n_rows > 1")


def _flag_orphan_keys(df: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
    """Flag ids missing from the parent table, avoiding a shuffle of ``df`` where possible.

    If the parent is too large to broadcast, join to the orphan keys instead, which are usually few.
    """
    flag_column = f"_unknown_{column}"
    parent_keys = parent_df.selectExpr(f"id AS {column}", f"false AS {flag_column}")
    if fits_broadcast(parent_keys, parent_keys.count()):
        flagged_df = df.join(broadcast(parent_keys), column, "left")
        return flagged_df.withColumn(
            flag_column, coalesce(flag_column, isnotnull(column))
        )
    orphan_keys = (
        df.select(column).dropna().distinct().join(parent_keys, column, "anti")
    )
    return join_lookup(
        df, orphan_keys.withColumn(flag_column, lit(True)), [column], "left"
    )

"""Deterministic sums and means that do not depend on row order or partitioning.

A floating-point sum depends on the order of its terms, which is enough to flip the last digit of a
rounded mean between two runs. Values are therefore rounded to 6 decimals and summed as integers.
The integer part and the fractional part (in millionths) use separate 64-bit sums, which is several
times faster than one decimal sum and has enough headroom for any realistic row count.

Columns are passed by name and must be of type double.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import avg, coalesce, expr

MILLION = 1_000_000

# Means below this fit in a bigint with 4 decimals. Larger doubles have no decimals worth preserving.
MAX_EXACT_VALUE = 9.2e14


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"IF(abs({col_name}) < double('inf'), {col_name}, NULL)")


def to_millionths(col_name: str) -> Column:
    """Return the value in whole millionths as a double, rounding half away from zero."""
    fast_sql = f"rint({col_name} * 1e6)"
    decimal_sql = f"double({_to_decimal_sql(col_name)} * {MILLION})"
    return expr(
        f"IF({_is_safe_to_scale_sql(col_name)}, {fast_sql}, coalesce({decimal_sql}, {fast_sql}))"
    )


def fixed_point_parts_sql(col_name: str) -> tuple[str, str]:
    """Return SQL for a value's integer part and fractional part (in millionths), as bigints."""
    integer_part = f"try_cast({col_name} AS bigint)"
    fast_sql = f"bigint(rint(({col_name} - {integer_part}) * 1e6))"
    decimal_sql = f"bigint(({_to_decimal_sql(col_name)} - {integer_part}) * {MILLION})"
    return (
        integer_part,
        f"IF({_is_safe_to_scale_sql(col_name)}, {fast_sql}, {decimal_sql})",
    )


def exact_sum(col_name: str) -> Column:
    """Aggregate to a decimal sum in millionths, or null if the values are too large."""
    sums = _Sums.of(col_name)
    return expr(
        f"IF({sums.fit}, {_combine_parts_sql(sums.wholes, sums.fractions)}, NULL)"
    )


def exact_mean(col_name: str) -> Column:
    """Aggregate to an unrounded mean, after rounding each input to 6 decimals."""
    return coalesce(
        exact_sum(col_name) / expr(f"count({col_name}) * 1e6"), avg(col_name)
    )


def rounded_mean(col_name: str, decimals: int = 2) -> Column:
    """Aggregate to the exact mean, rounded half away from zero to ``decimals`` (at most 3)."""
    return _Sums.of(col_name).rounded_mean(decimals)


def partial_aggregates(col_name: str) -> list[Column]:
    """Return the first-stage aggregates of a two-stage mean, including the count ``n_values``."""
    return [expr(sql).alias(name) for name, sql in _Sums.of(col_name)._asdict().items()]


def rounded_mean_from_partials(decimals: int = 2) -> Column:
    """Merge ``partial_aggregates`` rows into the ``rounded_mean`` of the underlying values."""
    merged = _Sums(
        "try_sum(wholes)", "sum(fractions)", "sum(rough)", "sum(n_values)", "every(fit)"
    )
    return merged.rounded_mean(decimals)


def rounded_quotient_sql(
    integer_sum: str, fraction_sum: str, count: str, decimals: int = 2
) -> str:
    """Return SQL that divides a fixed-point sum by a count, rounded as in ``rounded_mean``."""
    # Rounding depends only on the first dropped digit, so later digits can be truncated.
    divisor = f"({count} * {10 ** (5 - decimals)})"
    fast_sql = f"({integer_sum} * {MILLION} + {fraction_sum}) DIV {divisor}"
    decimal_sql = f"({_combine_parts_sql(integer_sum, fraction_sum)}) DIV {divisor}"
    return f"round(IF(abs({integer_sum}) < 1e12, {fast_sql}, {decimal_sql}), -1) / 1e{decimals + 1}"


class _Sums(NamedTuple):
    """SQL aggregate expressions for a group. The fixed-point sums are valid if ``fit`` is true."""

    wholes: str
    fractions: str
    rough: str
    n_values: str
    fit: str

    @classmethod
    def of(cls, col_name: str) -> "_Sums":
        integer_part, fraction_part = fixed_point_parts_sql(col_name)
        integer_sum = f"try_sum({integer_part})"
        in_range = (
            f"max(abs({col_name})) < {MAX_EXACT_VALUE:e} AND {integer_sum} IS NOT NULL"
        )
        return cls(
            integer_sum,
            f"sum({fraction_part})",
            f"sum({col_name})",
            f"count({col_name})",
            in_range,
        )

    def rounded_mean(self, decimals: int) -> Column:
        exact_sql = rounded_quotient_sql(
            self.wholes, self.fractions, self.n_values, decimals
        )
        approx_sql = f"round({self.rough} / {self.n_values}, {decimals})"
        return expr(f"coalesce(IF({self.fit}, {exact_sql}, NULL), {approx_sql})")


def _combine_parts_sql(integer_sum: str, fraction_sum: str) -> str:
    return f"CAST({integer_sum} AS decimal(20)) * {MILLION} + {fraction_sum}"


def _is_safe_to_scale_sql(col_name: str) -> str:
    """Return the fast-path predicate. Only large values and near-ties need slow decimal math."""
    return f"abs({col_name}) < 1e6 AND abs({col_name} * 1e6 - rint({col_name} * 1e6)) < 0.499d"


def _to_decimal_sql(col_name: str) -> str:
    return f"try_cast({col_name} AS decimal(24, 6))"

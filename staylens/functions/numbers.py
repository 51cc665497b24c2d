"""Arithmetic that is well defined for nulls, non-finite values and zero-width ranges."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Indexes are clamped to this magnitude so that neighbouring indexes cannot overflow a bigint.
_MAX_INDEX = float(2**62)


def is_finite(*col_names: str) -> Column:
    """Check that none of the given columns is null, NaN or infinite."""
    return F.expr(" AND ".join(map(_is_finite_sql, col_names)))


def finite_or_null(value: str) -> Column:
    """Evaluate a SQL expression, replacing NaN and infinite values with null."""
    return F.expr(f"IF({_is_finite_sql(value)}, {value}, NULL)")


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to `low..high`. Unlike `least` and `greatest`, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def rescale(
    value: Column,
    min_value: Column,
    max_value: Column,
    low: float = 0.0,
    high: float = 1.0,
) -> Column:
    """Min-max scale `min_value..max_value` to `low..high`. A zero-width range maps to `low`."""
    scaled = low + (high - low) * (value - min_value) / (max_value - min_value)
    return F.when(max_value != min_value, scaled).when(value.isNotNull(), float(low))


def bin_index(col_name: str, width: float) -> Column:
    """Return the exact floor of a column divided by `width`, or null for non-finite values.

    With `floor(value / width)`, floating-point rounding moves values on a bin boundary into the
    next bin. The remainder of two doubles is exact, so the index is derived from that instead.
    """
    remainder = f"{col_name} % {width}D"
    return _floor_to_index(
        col_name,
        f"rint(({col_name} - {remainder}) / {width}D) - IF({remainder} < 0, 1, 0)",
    )


def bucket_index(value: str, width: float | str) -> Column:
    """Compute a cheaper `bin_index` for join keys: monotonic, but may be off by one at a boundary.

    `value` is a SQL expression, as is `width` when given as a string.
    """
    divisor = width if isinstance(width, str) else f"{width}D"
    return _floor_to_index(value, f"({value}) / {divisor}")


def strip_index(
    value: Column, min_value: Column, max_value: Column, num_strips: Column | int
) -> Column:
    """Return the zero-based index among `num_strips` equal-width bins of `min_value..max_value`.

    The index is non-decreasing in the value. It is -1 below the range and `num_strips` above it.
    """
    fraction = F.coalesce(
        F.try_divide(value - min_value, max_value - min_value), F.lit(0.0)
    )
    index = F.least(F.floor(fraction * num_strips), F.lit(num_strips) - 1)
    return (
        F.when(value < min_value, -1)
        .when(value > max_value, num_strips)
        .otherwise(index)
    )


def _is_finite_sql(value: str) -> str:
    # Spark orders NaN above infinity, so this comparison also excludes NaN.
    return f"({value}) IS NOT NULL AND abs({value}) < double('Infinity')"


def _floor_to_index(value: str, quotient: str) -> Column:
    clamped = f"greatest(least({quotient}, {_MAX_INDEX}D), -{_MAX_INDEX}D)"
    return F.expr(f"IF({_is_finite_sql(value)}, floor({clamped}), NULL)")

"""Column expressions for currency, ratios and rounding.

Monetary amounts are summed as integer cents. Integer sums are exact, so results do not depend on partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log1p, rint, try_divide, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def cents(amount: ColumnOrName) -> Column:
    """Convert dollars to integer cents."""
    return rint(as_column(amount) * 100).cast("bigint")


def cents_to_dollars(amount: ColumnOrName) -> Column:
    """Convert cents to dollars."""
    return as_column(amount) / 100


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is 0."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def rounded_percent(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int
) -> Column:
    """Compute a percentage from two counts, rounded half to even. Scaling before dividing keeps ties exact."""
    scale = 10**decimals
    return rint(try_divide(as_column(numerator) * (100.0 * scale), denominator)) / scale


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Round half to even, matching NumPy. ``bround`` uses the decimal string and differs on values such as 1.015."""
    scale = 10**decimals
    return rint(as_column(value) * scale) / scale


def exact_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two integers without overflow or rounding, so that ratios can be compared exactly."""
    return as_column(left).cast("decimal(19, 0)") * as_column(right).cast(
        "decimal(19, 0)"
    )


def log_scaled(value: ColumnOrName) -> Column:
    """Return ln(1 + x), clipping negative inputs such as net refunds to 0."""
    return log1p(greatest(value, lit(0.0)))


def zero_if_negligible(value: ColumnOrName, tolerance: float) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with 0 to remove floating-point noise."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(as_column(value))

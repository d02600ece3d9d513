"""Bands, segments and display labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    format_number,
    format_string,
    get,
    length,
    lit,
    nullifzero,
    substring,
    when,
)

from tillworks.functions.numbers import ColumnOrName, as_column, round_half_even

UNKNOWN = "Unknown"
NATIONAL_BRAND = "National"
PRIVATE_LABEL = "Private"

# The code for "no children" in kids_count, and for "no display" and "no mailer" in promotions.
NONE_CODE = "0"

# The documented income and age bands in ascending order, grouped by segment.
INCOME_SEGMENTS = {
    "Low Income": ("Under 15K", "15-24K", "25-34K"),
    "Middle Income": ("35-49K", "50-74K", "75-99K"),
    "High Income": (
        "100-124K",
        "125-149K",
        "150-174K",
        "175-199K",
        "200-249K",
        "250K+",
    ),
}
AGE_SEGMENTS = {
    "Young Adults (19-34)": ("19-24", "25-34"),
    "Middle-aged (35-54)": ("35-44", "45-54"),
    "Older Adults (55+)": ("55-64", "65+"),
}
WITH_KIDS, NO_KIDS = "With Kids", "No Kids"

TOP_INCOME = "100K+"
INCOME_BANDS = tuple(band for bands in INCOME_SEGMENTS.values() for band in bands)
AGE_BANDS = tuple(band for bands in AGE_SEGMENTS.values() for band in bands)
HOUSEHOLD_SIZES = ("1", "2", "3", "4", "5+")
COLLAPSED_INCOME_BANDS = (
    *INCOME_SEGMENTS["Low Income"],
    *INCOME_SEGMENTS["Middle Income"],
    TOP_INCOME,
)

# Bands for the mean days between trips, and the inclusive upper bound of each band except the last.
FREQUENCY_BANDS = (
    "Very Frequent (≤3 days)",
    "Frequent (4-7 days)",
    "Regular (8-14 days)",
    "Occasional (15-30 days)",
    "Infrequent (>30 days)",
)
FREQUENCY_CUTS = (3, 7, 14, 30)

# Product categories that represent accounting entries or prescriptions rather than retail merchandise.
NON_MERCHANDISE = (
    "COUPON/MISC ITEMS",
    "MISCELLANEOUS",
    "COUPON",
    "MISC ITEMS",
    "PHARMACEUTICAL",
    "RX CLAIMS",
)


def lookup(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up a key in a small mapping, returning null if it is not found."""
    return coalesce(
        *(when(as_column(key) == map_key, value) for map_key, value in mapping.items())
    )


def is_merchandise(
    category: ColumnOrName, excluded: Sequence[str] = NON_MERCHANDISE
) -> Column:
    """Return true unless the category is excluded. A null category counts as merchandise."""
    return coalesce(~as_column(category).isin(*excluded), lit(True))


def collapse_income(income: ColumnOrName) -> Column:
    """Merge the six sparse bands of 100K and above into one, leaving other values unchanged."""
    income = as_column(income)
    return when(income.isin(*INCOME_SEGMENTS["High Income"]), TOP_INCOME).otherwise(
        income
    )


def income_segment(income: ColumnOrName) -> Column:
    """Map an income band to low, middle or high income, or to ``UNKNOWN`` if it is null or undocumented."""
    return _band_to_segment(as_column(income), INCOME_SEGMENTS)


def age_segment(age: ColumnOrName) -> Column:
    """Map an age band to young, middle-aged or older, or to ``UNKNOWN`` if it is null or undocumented."""
    return _band_to_segment(as_column(age), AGE_SEGMENTS)


def kids_segment(kids_count: ColumnOrName) -> Column:
    """Return ``NO_KIDS`` if the household reported no children, and ``WITH_KIDS`` otherwise, including for null."""
    return when(as_column(kids_count) == NONE_CODE, NO_KIDS).otherwise(WITH_KIDS)


def band_ordinal(band: ColumnOrName, bands: Sequence[str]) -> Column:
    """Encode a band as its 1-based position in ascending ``bands``, imputing the midpoint if null or undocumented."""
    position = nullifzero(array_position(lit(list(bands)), as_column(band)))
    return coalesce(position, lit((len(bands) + 1) / 2))


def frequency_band(
    mean_gap: ColumnOrName, cuts: Sequence[float] = FREQUENCY_CUTS
) -> Column:
    """Bucket a household's mean days between trips into a frequency band. ``cuts`` are inclusive upper bounds."""
    band_index = sum((as_column(mean_gap) > cut).cast("int") for cut in cuts)
    return get(lit(list(FREQUENCY_BANDS)), band_index)


def shortened(text: ColumnOrName, width: int = 20) -> Column:
    """Truncate text to ``width`` characters, appending '...' if it was longer."""
    truncated = concat(substring(text, 1, width), lit("..."))
    return when(length(text) > width, truncated).otherwise(as_column(text))


def money_label(amount: ColumnOrName, decimals: int = 2) -> Column:
    """Format a dollar amount, e.g. '$1,234.50', rounding half to even. Zero is always unsigned."""
    rounded = round_half_even(amount, decimals).cast(f"decimal(38, {decimals:d})")
    return concat(lit("$"), format_number(rounded, decimals))


def product_label() -> Column:
    """Format a product label, e.g. 'MILK: WHOLE MILK (Private)', using ``UNKNOWN`` for null fields."""
    parts = (
        coalesce(col_name, lit(UNKNOWN))
        for col_name in ("product_category", "product_type", "brand")
    )
    return format_string("%s: %s (%s)", *parts)


def _band_to_segment(band: Column, segments: Mapping[str, Sequence[str]]) -> Column:
    return coalesce(
        *(when(band.isin(*bands), name) for name, bands in segments.items()),
        lit(UNKNOWN),
    )

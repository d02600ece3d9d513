import math
from datetime import date, datetime

import numpy as np
import pytest

from tillworks.functions import dates, labels, numbers, special
from tillworks.operators.tabulation import create_local_table


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to a list of values and collects the results."""

    def evaluate(column_func, data_type: str, values: list) -> list:
        df = create_local_table(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(column_func("x")).collect()]

    return evaluate


def test_cents_conversion_handles_floating_point_error(apply):
    assert apply(numbers.cents, "double", [1.15, 0.07, -4.35, -0.0, 1234567.89]) == [
        115,
        7,
        -435,
        0,
        123456789,
    ]


def test_round_half_even_matches_numpy(apply):
    values = [1.015, 0.125, 0.375, -2.675]
    assert apply(lambda x: numbers.round_half_even(x, 2), "double", values) == list(
        np.round(values, 2)
    )


def test_rounded_percent_rounds_ties_to_even(spark):
    counts = create_local_table(
        spark, [(23, 2000), (21, 2000), (1, 0)], "part long, whole long"
    )
    assert [
        row[0]
        for row in counts.select(numbers.rounded_percent("part", "whole", 1)).collect()
    ] == [1.2, 1.0, None]


def test_elapsed_days_counts_full_days_regardless_of_dst(spark):
    intervals = [
        (datetime(2023, 12, 10, 23), datetime(2023, 12, 31, 22)),
        (datetime(2023, 12, 10, 22), datetime(2023, 12, 31, 22)),
        (datetime(2023, 3, 12, 2, 30), datetime(2023, 4, 2, 2, 30)),
    ]
    df = create_local_table(spark, intervals, "start timestamp_ntz, end timestamp_ntz")
    assert [
        row[0] for row in df.select(dates.elapsed_days("start", "end")).collect()
    ] == [20, 21, 21]


def test_week_starts_on_monday(apply):
    days = [date(2023, 1, 2), date(2023, 1, 8)]
    assert apply(dates.day_of_week, "date", days) == [1, 7]
    assert apply(lambda x: dates.day_name(dates.day_of_week(x)), "date", days) == [
        "Monday",
        "Sunday",
    ]


def test_time_of_day_bucket_includes_start_hour(apply):
    assert apply(
        dates.time_of_day_number, "int", [0, 5, 6, 11, 12, 16, 17, 20, 21]
    ) == [4, 4, 1, 1, 2, 2, 3, 3, 4]


def test_week_53_maps_to_separate_period(apply):
    assert apply(dates.four_week_period, "long", [1, 4, 5, 52, 53]) == [1, 1, 2, 13, 14]


def test_frequency_band_includes_upper_bound(apply):
    bands = apply(
        labels.frequency_band, "double", [0.0, 3.0, 3.01, 7.0, 14.0, 30.0, 30.5]
    )
    assert bands == [labels.FREQUENCY_BANDS[i] for i in (0, 0, 1, 1, 2, 3, 4)]


def test_demographic_labels_handle_null_and_undocumented_values(apply):
    incomes = ["25-34K", "35-49K", "250K+", "under 15k", None]
    assert apply(labels.income_segment, "string", incomes) == [
        *labels.INCOME_SEGMENTS,
        "Unknown",
        "Unknown",
    ]
    assert apply(labels.collapse_income, "string", incomes) == [
        "25-34K",
        "35-49K",
        "100K+",
        "under 15k",
        None,
    ]
    assert apply(labels.kids_segment, "string", ["0", "none", None]) == [
        "No Kids",
        "With Kids",
        "With Kids",
    ]


def test_null_category_counts_as_merchandise(apply):
    assert apply(
        labels.is_merchandise, "string", ["COUPON", "coupon", None, "MILK"]
    ) == [False, True, True, True]


def test_display_labels(apply):
    emoji = "\U0001f95b"
    assert apply(labels.shortened, "string", [emoji * 20, emoji * 21, None]) == [
        emoji * 20,
        emoji * 20 + "...",
        None,
    ]
    assert apply(labels.money_label, "double", [1234.5]) == ["$1,234.50"]
    whole_dollars = apply(
        lambda x: labels.money_label(x, 0), "double", [1234.5, 3.5, -0.5, -5.49]
    )
    assert whole_dollars == ["$1,234", "$4", "$0", "$-5"]


def test_iso_year_can_differ_from_calendar_year(apply):
    days = [date(2023, 1, 1), date(2024, 12, 30)]
    date_parts = [
        apply(func, "date", days)
        for func in (dates.iso_year, dates.iso_week, dates.month_abbreviation)
    ]
    assert date_parts == [[2022, 2025], [52, 1], ["Jan", "Dec"]]


def test_digamma_matches_harmonic_numbers(apply):
    counts = [1, 2, 3, 10, 1000]
    expected = [math.fsum(1 / k for k in range(1, n)) - np.euler_gamma for n in counts]
    assert apply(special.digamma, "long", counts) == pytest.approx(expected, abs=1e-10)


@pytest.mark.parametrize(
    "degrees, closed_form",
    [
        (1, lambda t: 1 - 2 * math.atan(t) / math.pi),
        (2, lambda t: 1 - t / math.sqrt(2 + t * t)),
        (4, lambda t: 1 - t * (t * t + 6) / (t * t + 4) ** 1.5),
        (10**10, lambda t: math.erfc(t / math.sqrt(2))),
    ],
)
def test_student_t_p_value_matches_closed_forms(apply, degrees, closed_form):
    t_stats = [0.0, 0.3, -1.96, 3.674235, 50.0]
    *p_values, null_result = apply(
        lambda t: special.student_two_sided_p(t, str(degrees)),
        "double",
        [*t_stats, None],
    )
    assert p_values == pytest.approx([closed_form(abs(t)) for t in t_stats], abs=1e-8)
    assert null_result is None

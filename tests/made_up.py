"""Test data builders. All households, products and purchases are synthetic, and edge-case values are intentional."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillworks.functions.labels import INCOME_BANDS
from tillworks.sources.schemas import DISCOUNT_COLUMNS, SCHEMAS

END = datetime(2023, 12, 31, 22)


def line(
    household: int = 1,
    basket: int = 1,
    sales: float = 1.0,
    at: datetime = END,
    **overrides,
) -> dict:
    """Build a transaction line from default values and optional column overrides."""
    return {
        "household_id": household,
        "store_id": 1,
        "basket_id": basket,
        "product_id": 1,
        "quantity": 1,
        "sales_value": float(sales),
        "retail_disc": 0.0,
        "coupon_disc": 0.0,
        "coupon_match_disc": 0.0,
        "week": int(at.strftime("%W")) + 1,
        "transaction_timestamp": at,
    } | overrides


def before_end(**timedelta_kwargs) -> datetime:
    return END - timedelta(**timedelta_kwargs)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling omitted columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def write_tables(output_dir: Path, **rows: list[dict]) -> str:
    """Write all eight tables as Parquet, empty unless rows are given, and return the directory path."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, rows.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _rows(name: str, values) -> list[dict]:
    return [dict(zip(SCHEMAS[name].names, row, strict=True)) for row in values]


def single_purchase() -> dict[str, list[dict]]:
    """Return one row per table, so that all distributions are constant and the training set is empty."""
    return {
        "transaction_lines": [
            line(retail_disc=0.1, coupon_disc=0.2, coupon_match_disc=0.3)
        ],
        "products": _rows(
            "products", [(1, 1, "GROCERY", "Private", "MILK", "WHOLE MILK", "1 L")]
        ),
        "demographics": _rows(
            "demographics", [(1, "65+", "250K+", None, None, "1", "Single", "0")]
        ),
        "campaigns": _rows("campaigns", [(1, 1)]),
        "campaign_descriptions": _rows(
            "campaign_descriptions", [(1, "Type A", END.date(), END.date())]
        ),
        "coupons": _rows("coupons", [(1, 1, 1)]),
        "coupon_redemptions": _rows("coupon_redemptions", [(1, 1, 1, END.date())]),
        "promotions": _rows("promotions", [(1, 1, "0", "A", 53)]),
    }


def awkward_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small tables with key skew, ties, duplicates, nulls, unmatched keys, extreme IDs and confusable text."""
    rng = random.Random(seed)
    households = [-3, 0, 2**62, 2**62 + 1, *range(1, 117)]
    products = [-1, 2**40, *range(1, 59)]
    campaigns = range(1, 9)

    # The last two values sort in opposite orders by code point and by UTF-16 code unit.
    edge_case_names = [None, "", "ALL", "Unknown", "Ａ", "\U0001f95b"]
    categories = [
        "MILK",
        "milk",
        "MILK ",
        "BREAD",
        "BREAD",
        "EGGS",
        "COUPON",
        "RX CLAIMS",
        "coupon",
        *edge_case_names,
    ]
    catalog = [
        (
            product,
            rng.choice([None, 1, 2]),
            rng.choice(
                [
                    "GROCERY",
                    "GROCERY",
                    "GROCERY",
                    "grocery",
                    "DELI",
                    "MILK",
                    "MEAT",
                    "FUEL",
                    *edge_case_names,
                ]
            ),
            rng.choice(["Private", "National", "National", "private", None]),
            rng.choice(categories),
            rng.choice(
                [
                    "A",
                    "B",
                    "\U0001f95b" * 20,
                    "\U0001f95b" * 21,
                    "tab\tand\nbreak " * 200,
                    None,
                ]
            ),
            rng.choice(["1 L", " ", None]),
        )
        for product in products[:-4]
    ]
    demographics = [
        (
            household,
            rng.choice(["19-24", "25-34", "35-44", "35-44", "35-44 ", "65+", None]),
            rng.choice([*INCOME_BANDS, "under 15k", "100K+", None]),
            rng.choice(["Homeowner", "Renter", None]),
            rng.choice(["Married", None]),
            rng.choice(["1", "2", "2", "5+", "", None]),
            rng.choice(["Couple", "Other", "", None]),
            rng.choice(["0", "0", "1", "none", None]),
        )
        for household in [*households[:95], 500, 501]
    ]
    descriptions = [
        (1, "Type A", date(2023, 5, 1), date(2023, 6, 15)),
        (2, "Type B", date(2022, 12, 1), date(2023, 1, 20)),
        (3, "Type B", date(2023, 12, 1), date(2999, 12, 31)),
        (4, "type a", date(2023, 8, 1), date(2023, 8, 1)),
        (5, None, date(2023, 9, 1), date(2023, 8, 1)),
        (6, "Type C", date(2023, 7, 1), None),
        (7, "Type C", None, date(2023, 3, 1)),
        (20, "Type D", date(2025, 1, 1), date(2025, 1, 2)),
    ]
    coupons = [
        (rng.randrange(150), rng.choice(products), rng.choice([1, 1, *campaigns]))
        for _ in range(260)
    ]
    redemptions = [
        (
            rng.choice([0, 0, 600, *households[:30]]),
            rng.choice([3, 999, rng.randrange(110), rng.randrange(110)]),
            rng.choice([30, *campaigns]),
            rng.choice(
                [
                    None,
                    *(
                        date(2023, 1, 1) + timedelta(days=rng.randrange(420))
                        for _ in range(9)
                    ),
                ]
            ),
        )
        for _ in range(300)
    ]
    locations = ["0", "0", " 0", "00", "A", "a", "", None]
    promotions = [
        (
            rng.choice(products),
            rng.choice([2, 9, 10]),
            *rng.choices(locations, k=2),
            rng.randrange(-2, 70),
        )
        for _ in range(1500)
    ]
    exposures = [
        (rng.choice(campaigns), rng.choice([700, *households[20:]])) for _ in range(250)
    ]
    return {
        "transaction_lines": _make_edge_case_lines(rng, households, products),
        "products": _rows("products", catalog),
        "demographics": _rows("demographics", demographics),
        "campaigns": _rows("campaigns", exposures + exposures[:1] * 100),
        "campaign_descriptions": _rows("campaign_descriptions", descriptions),
        "coupons": _rows(
            "coupons",
            coupons + coupons[:20] + [(3, product, 9) for product in products[::2]],
        ),
        "coupon_redemptions": _rows(
            "coupon_redemptions", redemptions + redemptions[:10]
        ),
        "promotions": _rows("promotions", promotions + promotions[:1] * 700),
    }


def _make_edge_case_lines(
    rng: random.Random, households: list[int], products: list[int]
) -> list[dict]:
    product_weights = [1 / (i % 50 + 2) for i in range(len(products))]
    boundaries = [
        before_end(days=days, microseconds=offset)
        for days in (21, 28, 56, 84)
        for offset in (-1, 0, 1)
    ]
    dst_and_year_end_times = [
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 11, 5, 1, 30),
        datetime(2022, 12, 31, 23, 59),
    ]

    def make_line(
        household: int, basket: int, at: datetime, product: int | None = None
    ) -> dict:
        return line(
            household,
            basket,
            rng.choice(
                [
                    0.0,
                    -0.0,
                    -4.35,
                    0.07,
                    1.0,
                    1.15,
                    2.29,
                    5.0,
                    rng.randrange(2000) / 100,
                ]
            ),
            at,
            store_id=(2, 10, 11)[basket % 3],
            product_id=(
                rng.choices(products, product_weights)[0]
                if product is None
                else product
            ),
            quantity=rng.choice([1, 1, 1, 2, 0, -1, 25_000]),
            **{
                column: rng.choice([0.0, -0.0, 0.29, -0.55, 1.1])
                for column in DISCOUNT_COLUMNS
            },
        )

    rows = []
    for household in households[:100]:
        active_days = rng.choice([364, 364, 364, rng.randrange(1, 340)])
        for _ in range(400 if household == 0 else rng.choice([1, 2, 5, 12, 30])):
            at = datetime(
                2023, 1, 1, rng.choice([5, 6, 11, 12, 16, 17, 20, 21, 23]), 58
            )
            at += timedelta(days=rng.randrange(active_days))
            basket = rng.randrange(3000)
            rows += [
                make_line(household, basket, at + timedelta(minutes=n))
                for n in range(rng.choice([1, 2, 3, 6]))
            ]
    for household, at in zip(households[100:], boundaries + dst_and_year_end_times):
        rows += [
            make_line(household, 5000 + household, at),
            make_line(1, 6000 + household, at),
        ]
    rows += [make_line(2, 9000, END, product) for product in products]
    rows += [
        line(115, 9001, -2.5, product_id=products[-1]),
        line(116, 9002, 3),
        line(116, 9002, -3),
    ]
    rows += rows[:40] + rows[100:101] * 500
    rng.shuffle(rows)
    return rows

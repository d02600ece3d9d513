from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tillworks import load_tables
from tillworks.plans.streams import stream_daily_sales
from tillworks.sources.catalog import SchemaError, read_table
from tillworks.sources.schemas import CHURN_TABLES, SCHEMAS

LINE = made_up.line()


def store(output_dir, name: str, rows: list[dict], **column_overrides: pa.Array) -> str:
    table = made_up.arrow_table(name, rows)
    for column, values in column_overrides.items():
        table = table.drop_columns(column).append_column(column, values)
    pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "which, names",
    [
        (None, list(SCHEMAS)),
        ("products", ["products"]),
        (["coupons", "campaigns"], ["coupons", "campaigns"]),
        (CHURN_TABLES, list(CHURN_TABLES)),
        ([], []),
    ],
)
def test_loads_tables_by_name(spark, year_of_sales, which, names):
    tables = load_tables(spark, year_of_sales, which)
    assert list(tables) == names
    assert all(
        df.schema == SCHEMAS[name] and not df.isEmpty() for name, df in tables.items()
    )


@pytest.mark.parametrize("which", ["receipts", ["products", "receipts"]])
def test_unknown_table_name_raises_key_error(spark, year_of_sales, which):
    with pytest.raises(KeyError, match="receipts"):
        load_tables(spark, year_of_sales, which)


@pytest.mark.parametrize("which", [123, [1], {"products": 1}])
def test_invalid_table_selector_raises_type_error(spark, year_of_sales, which):
    with pytest.raises(TypeError):
        load_tables(spark, year_of_sales, which)


def test_missing_table_raises_but_empty_directory_reads_as_empty_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="coupons"):
        read_table(spark, str(tmp_path), "coupons")
    (tmp_path / "coupons.parquet").mkdir()
    assert read_table(spark, str(tmp_path), "coupons").isEmpty()


def test_transaction_lines_falls_back_to_transactions_only_when_missing(
    spark, tmp_path
):
    pq.write_table(
        made_up.arrow_table("transaction_lines", [made_up.line()] * 2),
        tmp_path / "transactions.parquet",
    )
    assert read_table(spark, str(tmp_path), "transaction_lines").count() == 2
    assert (
        read_table(
            spark,
            store(tmp_path, "transaction_lines", [made_up.line()]),
            "transaction_lines",
        ).count()
        == 1
    )


def test_schema_error_reports_missing_column(spark, tmp_path):
    pq.write_table(pa.table({"campaign_id": [1]}), tmp_path / "campaigns.parquet")
    with pytest.raises(SchemaError, match="household_id"):
        read_table(spark, str(tmp_path), "campaigns")


@pytest.mark.parametrize(
    "column, value",
    [("quantity", 1.5), ("sales_value", "1"), ("transaction_timestamp", 1)],
)
def test_schema_error_reports_column_with_type_mismatch(spark, tmp_path, column, value):
    input_dir = store(
        tmp_path, "transaction_lines", [made_up.line()], **{column: pa.array([value])}
    )
    with pytest.raises(SchemaError, match=column):
        read_table(spark, input_dir, "transaction_lines")


@pytest.mark.parametrize(
    "stored",
    [pa.timestamp("ns"), pa.timestamp("us", "UTC"), pa.timestamp("ms")],
    ids=str,
)
def test_timestamp_types_preserve_wall_clock_time_and_date(spark, tmp_path, stored):
    times = [
        datetime(2023, 3, 12, 2, 30, 0, 123000),
        datetime(1969, 12, 31, 23, 59, 59, 999000),
    ]
    store(
        tmp_path,
        "transaction_lines",
        [made_up.line()] * 2,
        transaction_timestamp=pa.array(times, stored),
    )
    input_dir = store(
        tmp_path,
        "coupon_redemptions",
        [{}] * 3,
        redemption_date=pa.array([*times, None], stored),
    )

    tables = load_tables(
        spark.newSession(), input_dir, ["transaction_lines", "coupon_redemptions"]
    )

    assert all(df.schema == SCHEMAS[name] for name, df in tables.items())
    assert [
        row.transaction_timestamp for row in tables["transaction_lines"].collect()
    ] == times
    dates = [row.redemption_date for row in tables["coupon_redemptions"].collect()]
    assert dates == [date(2023, 3, 12), date(1969, 12, 31), None]


def test_truncates_nanoseconds_to_microseconds(spark, tmp_path):
    nanos = pa.array([1_700_000_000_123_456_999], pa.timestamp("ns"))
    input_dir = store(
        tmp_path, "transaction_lines", [made_up.line()], transaction_timestamp=nanos
    )
    actual = (
        read_table(spark.newSession(), input_dir, "transaction_lines")
        .first()
        .transaction_timestamp
    )
    assert actual == datetime(2023, 11, 14, 22, 13, 20, 123456)


def test_reads_partitioned_table_with_narrower_types_and_extra_columns(spark, tmp_path):
    rows = [made_up.line(week=1), made_up.line(week=2)]
    table = made_up.arrow_table("transaction_lines", rows).drop_columns("quantity")
    table = table.append_column("quantity", pa.array([1, 1], pa.int32())).append_column(
        "till", pa.array([4, 5])
    )
    pq.write_to_dataset(
        table, tmp_path / "transaction_lines.parquet", partition_cols=["week"]
    )

    lines = read_table(spark, str(tmp_path), "transaction_lines")

    assert [row.asDict() for row in lines.orderBy("week").collect()] == rows


@pytest.mark.background
@pytest.mark.parametrize(
    "column, values",
    [
        ("sales_value", None),
        ("quantity", pa.array(["1"])),
        ("transaction_timestamp", pa.array([1], pa.timestamp("ns"))),
    ],
    ids=["missing", "mistyped", "mixed"],
)
def test_schema_mismatch_reports_column_and_file_in_batch_and_streaming(
    spark, tmp_path, column, values
):
    table_dir = tmp_path / "a b" / "transaction_lines.parquet"
    valid = made_up.arrow_table("transaction_lines", [LINE])
    invalid = (
        valid.drop_columns(column)
        if values is None
        else valid.drop_columns(column).append_column(column, values)
    )
    table_dir.mkdir(parents=True)
    for i, part in enumerate([valid, invalid, valid]):
        pq.write_table(part, table_dir / f"part-{i}.parquet")

    with pytest.raises(SchemaError, match=f"{column}.*part-1"):
        read_table(spark.newSession(), str(table_dir.parent), "transaction_lines")
    with pytest.raises(
        StreamingQueryException, match=f"{column}.*part-1|part-1.*{column}"
    ):
        stream_daily_sales(spark.newSession(), str(table_dir.parent))

"""Column-level data profiling for any DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, get, lit

from tillworks.operators.grouping import aggregate_in_chunks
from tillworks.operators.tabulation import union_by_name
from tillworks.runtime import is_small

# Spark's default bypass merge threshold: up to this many partitions, shuffle writes do not buffer rows in memory.
_UNBUFFERED_PARTITIONS = 200


def profile_nulls_and_duplicates(
    df: DataFrame, zero_count_cols: Sequence[str] = (), spread_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per column with its type, its null and zero counts, and the table's row and duplicate counts.

    ``zero_count`` is computed for the numeric columns in ``zero_count_cols`` and is null for the others.

    Grouping by all columns yields almost one group per row, so large tables are aggregated in chunks. Rows are
    partitioned by the ``spread_by`` columns present in ``df``, or by all columns if there are none. This affects
    performance only.
    """

    def count_occurrences(chunk: DataFrame) -> DataFrame:
        return chunk.groupBy(*df.columns).agg(count("*").alias("_copies"))

    def build_count_expr(condition: str) -> str:
        return f"coalesce(sum(IF({condition}, _copies, 0)), 0)"

    profile_structs = ", ".join(
        f"struct({name!r} AS column_name, {data_type!r} AS column_type,"
        f" {build_count_expr(f'`{name}` IS NULL')} AS null_count,"
        f" {build_count_expr(f'`{name}` = 0') if name in zero_count_cols else 'bigint(NULL)'} AS zero_count)"
        for name, data_type in df.dtypes
    )
    if is_small(df):
        occurrence_counts = count_occurrences(df)
    else:
        keys = [name for name in df.columns if name in spread_by] or df.columns
        # Full rows are wide, so cap each chunk at half the usual row count.
        occurrence_counts = aggregate_in_chunks(
            df, keys, count_occurrences, weight=2, min_pieces=_UNBUFFERED_PARTITIONS
        )
    return occurrence_counts.selectExpr(
        f"{build_count_expr('true')} AS row_count",
        "count(*) AS distinct_rows",
        f"array({profile_structs}) AS profile",
    ).selectExpr(
        "inline(profile)", "row_count", "row_count - distinct_rows AS duplicate_rows"
    )


def distinct_counts(
    df: DataFrame, low_cardinality_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each column's exact ``distinct_values`` count, treating null as a value. Each column is read once.

    The ``low_cardinality_cols`` are first deduplicated together. This affects performance only.
    """
    dedup_cols = [name for name in df.columns if name in low_cardinality_cols]
    projections = (df.drop(*dedup_cols), df.select(*dedup_cols).distinct())
    return union_by_name(
        *(
            _count_distinct_cells(projection)
            for projection in projections
            if projection.columns
        )
    )


def _count_distinct_cells(df: DataFrame) -> DataFrame:
    """Count distinct values per column by unpivoting each cell into a row.

    Using one value column per data type keeps values exact and the grouping key narrow.
    """
    slot_types = sorted({data_type for _, data_type in df.dtypes})
    slot_names = ", ".join(f"slot_{i}" for i in range(len(slot_types)))
    stack_args = ", ".join(
        f"{position}, "
        + ", ".join(
            f"`{name}`" if data_type == slot_type else f"CAST(NULL AS {slot_type})"
            for slot_type in slot_types
        )
        for position, (name, data_type) in enumerate(df.dtypes)
    )
    return (
        df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS (position, {slot_names})"
        )
        .distinct()
        .groupBy("position")
        .agg(count("*").alias("distinct_values"))
        .select(
            get(lit(df.columns), "position").alias("column_name"), "distinct_values"
        )
    )


def column_profile(
    df: DataFrame,
    zero_count_cols: Sequence[str] = (),
    low_cardinality_cols: Sequence[str] = (),
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Extend ``profile_nulls_and_duplicates`` with each column's completeness percentage and distinct count."""
    return (
        profile_nulls_and_duplicates(df, zero_count_cols, spread_by)
        .join(
            broadcast(distinct_counts(df, low_cardinality_cols)), "column_name", "left"
        )
        .selectExpr(
            "column_name",
            "column_type",
            "row_count",
            "null_count",
            "try_divide(100D * (row_count - null_count), row_count) AS pct_complete",
            "coalesce(distinct_values, 0) AS distinct_values",
            "zero_count",
            "duplicate_rows",
        )
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct values as strings, including null, with their row counts."""
    combination_counts = df.groupBy(*columns).count()
    return (
        combination_counts.selectExpr(
            "count", *(f"string(`{column}`) AS `{column}`" for column in columns)
        )
        .unpivot("count", list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.sum("count").alias("row_count"))
    )

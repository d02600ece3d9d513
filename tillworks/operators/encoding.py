"""Categorical feature encoding for long-format data: one row per observation and ``feature``, with its ``level``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    row_number,
    when,
)

from tillworks.runtime import materialize

OTHER = "Other"


def encode_categories(
    df: DataFrame, is_training: Column, min_count: int = 10
) -> DataFrame:
    """Merge rare levels into ``OTHER`` and assign each feature's levels a 0-based ``code`` in lexicographic order.

    A level is kept if it appears in at least ``min_count`` training rows. Rare, unseen and null levels are merged in
    every row, so held-out rows never affect which levels are kept. With ``min_count=0`` this is plain ordinal encoding.
    """
    is_frequent = (count_if(is_training) >= min_count) & isnotnull("level")
    vocabulary = materialize(
        df.groupBy("feature", "level")
        .agg(when(is_frequent, col("level")).otherwise(OTHER).alias("merged"))
        .selectExpr("feature", "merged")
        .distinct()
        .withColumn(
            "code",
            row_number().over(Window.partitionBy("feature").orderBy("merged")) - 1,
        )
    )
    level_codes = vocabulary.withColumnRenamed("merged", "level")
    fallback_codes = vocabulary.filter(col("merged") == OTHER).selectExpr(
        "feature", "code AS other_code"
    )
    return (
        df.join(level_codes, ["feature", "level"], "left")
        .join(fallback_codes, "feature", "left")
        .withColumn("level", when(isnull("code"), OTHER).otherwise(col("level")))
        .select(*df.columns, coalesce("code", "other_code").alias("code"))
    )

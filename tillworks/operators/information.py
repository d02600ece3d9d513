"""Mutual information between features and a class label, in nats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lead,
    lit,
    struct,
)

from tillworks.functions.special import digamma
from tillworks.operators.distributions import unpivot_values
from tillworks.operators.ordering import global_rank, rank_within_groups, running_totals
from tillworks.operators.tabulation import (
    fill_on_spine,
    create_level_table,
    union_with_label,
)

# Values are quantised to this power-of-two step so that floating-point sums and differences are exact.
_RESOLUTION = 2.0**-32


def discrete_mutual_information(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Compute ``units``, ``levels`` and the exact empirical ``mi`` per feature. Null counts as a separate level."""
    joint_counts = (
        df.selectExpr(
            f"`{label}` AS label",
            *(f"CAST(`{name}` AS string) AS `{name}`" for name in features),
        )
        .unpivot("label", list(features), "feature", "level")
        .groupBy("feature", "level", "label")
        .agg(count("*").alias("n"))
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY feature, level) AS level_size",
            "label = min(label) OVER (PARTITION BY feature, level) AS opens_level",
        )
    )
    # Sum p(x,y) * ln(p(y|x) / p(y)) per class first, so that no window spans all levels of a feature.
    scores = (
        joint_counts.groupBy("feature", "label")
        .agg(
            F.sum("n").alias("class_size"),
            count_if("opens_level").alias("levels"),
            expr("sum(n * ln(n / level_size)) AS given_level"),
        )
        .withColumn("units", expr("sum(class_size) OVER (PARTITION BY feature)"))
        .groupBy("feature", "units")
        .agg(
            F.sum("levels").alias("levels"),
            expr(
                "sum((given_level - class_size * ln(class_size / units)) / units) AS mi"
            ),
        )
        .withColumn("mi", expr("IF(mi < 1e-12, 0, mi)"))
    )
    spine = create_level_table(df.sparkSession, "feature", features)
    return fill_on_spine(spine, scores, ["feature"], ["units", "levels", "mi"])


def continuous_mutual_information(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    num_neighbours: int = 3,
    seed: int = 42,
    rows_per_window: int = 20_000,
) -> DataFrame:
    """Estimate ``mi`` per feature with the nearest-neighbour method of Ross (PLoS ONE 9(2), 2014), floored at 0.

    For each point, m counts the points of any class that are strictly closer than its k-th nearest same-class
    neighbour. The estimate is digamma(n) + mean digamma(k) - mean digamma(class size) - mean digamma(m). Classes with
    a single member are excluded.

    In one dimension this needs two sorts and no pairwise comparisons: the k-th same-class neighbour is within k ranks
    of the point, and m is the difference of two running counts. Ties are broken by infinitesimal noise, a hash of the
    unique ``key`` that is compared only when values or distances are equal. The hash also distributes rows with a hot
    value across many tasks.
    """
    points = (
        unpivot_values(df, [key, label], features)
        .filter("value IS NOT NULL")
        .selectExpr(
            "feature",
            f"`{label}` AS label",
            f"rint(value / {_RESOLUTION}D) * {_RESOLUTION}D AS x",
            f"shiftrightunsigned(xxhash64({seed:d}, feature, `{key}`), 4) AS noise",
        )
    )
    ranked = global_rank(
        points, ["feature", "label"], ["x", "noise"], size="class_size"
    )
    neighbourhoods = _with_knn_radius(
        ranked.filter("class_size > 1"),
        num_neighbours,
        max(rows_per_window, 2 * num_neighbours),
    )
    terms = digamma("k") - digamma("class_size") - digamma("m")
    scores = (
        _count_points_within_radius(neighbourhoods)
        .groupBy("feature")
        .agg(
            count("*").alias("n"),
            avg(terms).alias("terms"),
            expr("min(label) < max(label) AS has_classes"),
        )
        .filter("has_classes")
        .select("feature", greatest(digamma("n") + col("terms"), lit(0.0)).alias("mi"))
    )
    return fill_on_spine(
        create_level_table(df.sparkSession, "feature", features),
        scores,
        ["feature"],
        ["mi"],
    )


def rank_by_mutual_information(
    df: DataFrame,
    label: str,
    key: str,
    continuous: Sequence[str] = (),
    discrete: Sequence[str] = (),
) -> DataFrame:
    """Rank continuous and discrete features together by descending mutual information.

    The result has columns ``kind``, ``feature``, ``mi`` and ``mi_rank``.
    """
    scores = {}
    if continuous:
        scores["continuous"] = continuous_mutual_information(df, continuous, label, key)
    if discrete:
        scores["discrete"] = discrete_mutual_information(df, discrete, label)
    if not scores:
        raise ValueError("Name at least one continuous or discrete feature")
    return union_with_label("kind", scores).withColumn(
        "mi_rank", rank_within_groups([], F.round("mi", 12).desc(), "feature")
    )


def _with_knn_radius(
    ranked: DataFrame, num_neighbours: int, rows_per_window: int
) -> DataFrame:
    """Add ``k`` and ``radius``, the (x, noise) distance from each point to its k-th nearest same-class neighbour.

    Each class is split into chunks of consecutive ranks (``run``). Points near a chunk boundary are duplicated into
    the adjacent chunk, so every window partition contains all the neighbours of its own points.
    """
    chunk_id = f"(rank + {{shift}}) div {rows_per_window}".format
    chunks = f"explode(array_distinct(array({chunk_id(shift=-num_neighbours)}, {chunk_id(shift=num_neighbours)})))"
    window = Window.partitionBy("feature", "label", "run").orderBy("rank")
    offsets = [
        offset for offset in range(-num_neighbours, num_neighbours + 1) if offset
    ]
    distance = (
        "IF(other.rank > rank, struct(other.x - x AS x, other.noise - noise AS noise),"
        " struct(x - other.x AS x, noise - other.noise AS noise))"
    )
    return (
        ranked.withColumn("run", expr(chunks))
        .withColumn(
            "near",
            array(
                *(
                    lead(struct("rank", "x", "noise"), offset).over(window)
                    for offset in offsets
                )
            ),
        )
        .filter(f"run = {chunk_id(shift=0)}")
        .withColumn("k", expr(f"CAST(least({num_neighbours}, class_size - 1) AS int)"))
        .withColumn(
            "radius",
            expr(
                f"sort_array(transform(array_compact(near), other -> {distance}))[k - 1]"
            ),
        )
    )


def _count_points_within_radius(neighbourhoods: DataFrame) -> DataFrame:
    """Compute ``m``, the number of points of any class strictly within each point's radius.

    Uses a sweep line over the points and both endpoints of every interval. At equal positions, upper endpoints sort
    before points and lower endpoints after them, which excludes points exactly on the boundary.
    """
    point_cols = ["feature", "label", "rank", "class_size", "k"]
    sweep_events = neighbourhoods.selectExpr(
        *point_cols,
        """stack(3,
            x + radius.x, noise + radius.noise, 1, 0,
            x, noise, 0, 1,
            x - radius.x, noise - radius.noise, -1, 0
        ) AS (x, noise, side, points)""",
    )
    return (
        running_totals(
            sweep_events, ["feature"], ["x", "noise", desc("side")], ["points"]
        )
        .groupBy(*point_cols)
        .agg(expr("greatest(sum(side * points_running), 1) AS m"))
    )

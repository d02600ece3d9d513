"""Mix data sources to target weights with capped water-filling, using only built-in Spark functions.

A source's target is its weight times a common scale factor, capped at ``max_epochs`` times its size. Every document
is included once per full epoch in the target. The remaining partial epoch is filled by sampling documents in a seeded
random order, so each source ends up within half a document of its target.

The plan has one row per source. Texts are never sorted, and no single task processes all documents of a source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    explode,
    expr,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from tillworks.llm.columns import (
    join_derived_columns,
    text_or_empty,
    unique_column_name,
    words,
)
from tillworks.operators.ordering import global_rank, running_totals
from tillworks.runtime import materialize, release

# The hash that determines a document's sampling order has three radix digits of 11 bits each.
_DIGITS, _DIGIT_BITS = 3, 11


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` over the sources in code point order, nulls last."""
    sources = materialize(
        docs.select(col(source).cast("string").alias("source")).distinct()
    )
    pattern_index = (col("rank") - 1) % len(pattern)
    weight = lit([float(weight) for weight in pattern])[pattern_index]
    return global_rank(sources, [], [asc_nulls_last("source")]).select(
        "source", weight.alias("weight")
    )


def water_fill(
    sources: DataFrame, share: float = 1.0, max_epochs: float = 3.0
) -> DataFrame:
    """Add a ``target`` to rows of ``source``, ``source_size`` and ``weight``, allocating ``share`` of the total size.

    Repeatedly capping sources and redistributing their excess saturates them in order of capacity-to-weight ratio.
    Running totals therefore give the scale factor for each possible number of capped sources, and the highest is the
    feasible one. Sources without a positive weight get a target of 0. If all are capped, the leftover budget is unused.
    """
    has_weight = col("weight") > 0
    capacities = sources.withColumns(
        {
            "width": when(has_weight, col("weight").cast("double")).otherwise(0.0),
            "capacity": when(
                has_weight, col("source_size") * float(max_epochs)
            ).otherwise(0.0),
        }
    ).withColumn("height", try_divide("capacity", "width"))
    cumulative = running_totals(
        capacities, [], ["height", "source"], ["source_size", "capacity", "width"]
    )
    remaining_budget = col("source_size_total") * float(share) - expr(
        "capacity_running - capacity"
    )
    scale = cumulative.agg(
        F.max(try_divide(remaining_budget, expr("width_total - width_running + width")))
    ).first()[0]
    return capacities.select(
        *sources.columns,
        least("capacity", col("width") * (scale or 0.0)).alias("target"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 42,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> "Mix":
    """Plan how many times each document is sampled, given one ``weight`` per ``source``. Sizes are word counts.

    The mix totals ``share`` of the corpus word count. Null texts have size 0, and a null source is treated like any
    other. Sources with no words or no weight contribute nothing. Sampling order depends only on the seed and each row's
    key and text, so reruns are deterministic and duplicate rows are sampled together, like one larger document.
    """
    size = F.size(words(text_or_empty(text))).cast("bigint")
    sample_hash = shiftrightunsigned(
        xxhash64(lit(seed), key, text), 64 - _DIGITS * _DIGIT_BITS
    )
    source_col = col(source).cast("string")
    doc_sizes = materialize(
        docs.select(
            source_col.alias("source"), size.alias("size"), sample_hash.alias("place")
        )
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        join_derived_columns(
            sources,
            weights,
            {"source": col("source")},
            lambda row: {"weight": row["weight"]},
        )
    )
    plan = materialize(
        water_fill(sources, share, max_epochs)
        .withColumn(
            "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumns(
            {
                "missing": expr("bigint(round(target - epochs * source_size))"),
                "cutoff": expr("0L"),
            }
        )
    )
    for digit in reversed(range(_DIGITS)):
        previous_plan = plan
        plan = materialize(_refine_cutoff(plan, doc_sizes, digit * _DIGIT_BITS))
        release(previous_plan)
    release(doc_sizes, sources)
    rounded_cutoff = expr(
        "cutoff + IF(missing > 0 AND 2 * missing >= at_cutoff, 1, 0) AS cutoff"
    )
    return Mix(
        docs,
        plan.select(
            "source", "source_size", "weight", "target", "epochs", rounded_cutoff
        ),
        source_col,
        size,
        sample_hash,
    )


def _refine_cutoff(plan: DataFrame, doc_sizes: DataFrame, shift: int) -> DataFrame:
    """Extend each source's ``cutoff`` with the first radix digit whose cumulative word count reaches ``missing``."""
    prefixes = plan.selectExpr("source AS planned", "cutoff AS stem", "missing")
    cutoffs = (
        doc_sizes.join(
            prefixes,
            expr(
                f"source <=> planned AND shiftright(place, {shift + _DIGIT_BITS}) = stem"
            ),
        )
        .groupBy("source", "missing", shiftright("place", shift).alias("cutoff"))
        .agg(F.sum("size").alias("at_cutoff"))
        .withColumn(
            "reached",
            F.sum("at_cutoff").over(Window.partitionBy("source").orderBy("cutoff")),
        )
        .filter("reached >= missing")
        .groupBy("source")
        .agg(
            expr(
                "min(struct(cutoff, at_cutoff, missing - reached + at_cutoff AS missing)) AS first"
            )
        )
    )
    updated_cols = ("cutoff", "at_cutoff", "missing")
    return join_derived_columns(
        plan,
        cutoffs,
        {"source": col("source")},
        lambda row: {name: row["first"][name] for name in updated_cols},
    )


class Mix:
    """A data mixing plan. ``sources`` holds each source's size, weight, target, full epochs and sampling cutoff."""

    def __init__(
        self,
        docs: DataFrame,
        sources: DataFrame,
        source: Column,
        size: Column,
        sample_hash: Column,
    ):
        self.sources = sources
        self._docs = docs
        self._source = source
        self._size = size
        self._place = sample_hash

    def quotas(self) -> DataFrame:
        """Return the documents with ``size``, ``source_size``, ``target`` and ``copies`` added or overwritten."""

        def build_quota_columns(plan: Column) -> dict[str, Column]:
            source_cols = {"source_size": plan["source_size"], "target": plan["target"]}
            return {"size": self._size, **source_cols, "copies": self._copies(plan)}

        return join_derived_columns(
            self._docs, self.sources, {"source": self._source}, build_quota_columns
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with one row per planned copy of each document and its columns unchanged."""
        copies_col = unique_column_name(self._docs, "turn")
        with_copies = join_derived_columns(
            self._docs,
            self.sources,
            {"source": self._source},
            lambda plan: {copies_col: self._copies(plan)},
        )
        return with_copies.withColumn(
            copies_col, explode(array_repeat(lit(0), col(copies_col).cast("int")))
        ).drop(copies_col)

    def _copies(self, plan: Column) -> Column:
        return plan["epochs"] + (self._place < plan["cutoff"]).cast("bigint")

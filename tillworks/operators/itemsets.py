"""Exact support counts for itemsets and co-occurring item pairs.

Baskets are never exploded into one row per pair or subset. Each task accumulates partial counts in bounded NumPy
arrays, and Spark sums the results. The Arrow UDFs are defined as closures so that executors need NumPy and Arrow
but not this package.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations, groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    sort_array,
    try_divide,
)

from tillworks.operators.grouping import PIECE_ROWS, aggregate_in_chunks
from tillworks.operators.ordering import global_rank
from tillworks.operators.tabulation import create_local_table, union_by_name
from tillworks.runtime import lookup_side, materialize, shuffle_partitions

# Up to this many items, every task counts all pairs locally, which avoids shuffling the baskets.
SHORT_LIST_THRESHOLD = 256

_PAIR_COLUMNS = ("item_1", "item_2", "baskets", "baskets_1", "baskets_2")
_CANDIDATES_PER_STEP = 4096
_CELLS_PER_STEP = 2_000_000
_MIN_BASKETS_PER_TASK = 5_000_000


def min_support_count(min_support: float, total: int) -> int:
    """Return the smallest positive count that meets ``min_support``, using exact arithmetic: 1% of 700 is 7, not 8."""
    return max(1, math.ceil(Fraction(str(min_support)) * total))


def count_itemsets(baskets: DataFrame, candidates: Sequence[Sequence]) -> DataFrame:
    """Count the baskets that contain each candidate itemset.

    ``baskets`` must have an array column ``items``, and all candidates must have the same length. The result has
    ``items`` and a ``baskets`` count, and omits candidates that never occur.

    Each batch is encoded as one basket bitmap per item. A candidate's count is the popcount of the bitwise AND of its
    items' bitmaps.
    """
    schema = f"items {baskets.schema['items'].dataType.simpleString()}, baskets bigint"
    if not candidates:
        return create_local_table(baskets.sparkSession, [], schema)
    vocabulary = sorted({item for candidate in candidates for item in candidate})
    item_to_code = {item: code for code, item in enumerate(vocabulary)}
    candidate_codes = np.array(
        [[item_to_code[item] for item in candidate] for candidate in candidates],
        np.int32,
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(candidate_codes), np.int64)
        vocab_array = None
        for batch in batches:
            items = batch.column("items")
            vocab_array = pa.array(vocabulary, items.type.value_type)
            # Map out-of-vocabulary items to an extra sentinel row at the end.
            codes = (
                pc.index_in(items.flatten(), vocab_array)
                .fill_null(len(vocab_array))
                .to_numpy()
            )
            membership = np.zeros(
                (len(vocab_array) + 1, math.ceil(batch.num_rows / 64) * 64), bool
            )
            membership[codes, pc.list_parent_indices(items).to_numpy()] = True
            bitmaps = np.packbits(membership, axis=1).view(np.uint64)
            for start in range(0, len(candidate_codes), _CANDIDATES_PER_STEP):
                chunk = slice(start, start + _CANDIDATES_PER_STEP)
                intersections = np.bitwise_and.reduce(bitmaps[candidate_codes[chunk].T])
                counts[chunk] += np.bitwise_count(intersections).sum(
                    axis=1, dtype=np.int64
                )
        matched_idx = np.flatnonzero(counts)
        if len(matched_idx):
            offsets = np.arange(len(matched_idx) + 1) * candidate_codes.shape[1]
            itemsets = pa.ListArray.from_arrays(
                offsets, vocab_array.take(candidate_codes[matched_idx].ravel())
            )
            yield pa.record_batch({"items": itemsets, "baskets": counts[matched_idx]})

    return (
        baskets.select("items")
        .mapInArrow(count_partition, schema)
        .groupBy("items")
        .agg(F.sum("baskets").alias("baskets"))
    )


def frequent_itemsets(
    baskets: DataFrame, min_support: float, max_candidates: int = 500_000
) -> DataFrame:
    """Return the itemsets of any size that meet ``min_support``, as ``items``, ``baskets`` and ``support``.

    Uses Apriori (Agrawal and Srikant, VLDB 1994): itemsets grow by one item per pass, and a candidate is counted only
    if all its subsets are frequent. Tasks hold only the candidates, whose number depends on the support threshold
    rather than the data size. If a pass exceeds ``max_candidates``, the whole job falls back to MLlib's FP-growth.
    """
    baskets = materialize(baskets.select("items"))
    num_baskets = baskets.count()
    min_count = min_support_count(min_support, num_baskets)
    item_counts = baskets.select(explode("items").alias("item")).groupBy("item").count()
    level = item_counts.selectExpr("array(item) AS items", "count AS baskets")
    levels = []
    while True:
        frequent = (
            level.filter(f"baskets >= {min_count}").limit(max_candidates + 1).collect()
        )
        levels.append(create_local_table(baskets.sparkSession, frequent, level.schema))
        candidates = list(
            islice(
                _generate_candidates([tuple(row["items"]) for row in frequent]),
                max_candidates + 1,
            )
        )
        if max(len(frequent), len(candidates)) > max_candidates:
            fp_growth_itemsets = (
                FPGrowth(minSupport=(min_count - 0.5) / num_baskets)
                .fit(baskets)
                .freqItemsets
            )
            levels = [
                fp_growth_itemsets.selectExpr(
                    "sort_array(items) AS items", "freq AS baskets"
                )
            ]
            break
        if not candidates:
            break
        level = count_itemsets(baskets, candidates)
    return union_by_name(*levels).withColumn(
        "support", try_divide("baskets", lit(num_baskets))
    )


def _generate_candidates(frequent: list[tuple]) -> Iterator[tuple]:
    """Yield the sorted (k+1)-itemsets whose k-item subsets are all frequent."""
    frequent_set = set(frequent)
    for prefix, group in groupby(sorted(frequent), key=lambda itemset: itemset[:-1]):
        for suffix in combinations([itemset[-1] for itemset in group], 2):
            if frequent_set.issuperset(combinations(prefix + suffix, len(prefix) + 1)):
                yield prefix + suffix


def co_occurrences(
    baskets: DataFrame,
    items: DataFrame,
    min_count: int = 1,
    short_list_threshold: int = SHORT_LIST_THRESHOLD,
) -> DataFrame:
    """Return the pairs of the given items that co-occur in at least ``min_count`` baskets.

    ``baskets`` has ``basket_id`` and an array of distinct ``items``; ``items`` has ``item`` and its ``baskets`` count.
    The result has ``item_1`` < ``item_2``, the pair count ``baskets``, and the per-item counts ``baskets_1`` and
    ``baskets_2``.
    """
    items = items.select("item", "baskets")
    item_rows = items.limit(short_list_threshold + 1).collect()
    if len(item_rows) > short_list_threshold:
        return pair_counts(
            baskets.select("basket_id", explode("items").alias("item")),
            items,
            min_count,
        )
    item_counts = create_local_table(items.sparkSession, item_rows, items.schema)
    return (
        count_itemsets(
            baskets, list(combinations(sorted(row.item for row in item_rows), 2))
        )
        .filter(f"baskets >= {min_count}")
        .selectExpr("items[0] AS item_1", "items[1] AS item_2", "baskets")
        .join(broadcast(item_counts.toDF("item_1", "baskets_1")), "item_1")
        .join(broadcast(item_counts.toDF("item_2", "baskets_2")), "item_2")
        .select(*_PAIR_COLUMNS)
    )


def pair_counts(
    basket_items: DataFrame,
    items: DataFrame,
    min_count: int = 1,
    cells_per_task: int = 8_000_000,
    baskets_per_task: int | None = None,
) -> DataFrame:
    """Compute ``co_occurrences`` for any number of items from distinct (``basket_id``, ``item``) rows.

    The co-occurrence matrix is partitioned into row stripes that each fit in a task. A basket is replicated once to
    each stripe that owns one of its items, truncated to the items that stripe needs, so the work for a very large
    basket is spread across stripes. Items are assigned to stripes round-robin by frequency, and a stripe that would
    still receive too many baskets is salted into shards. An unsalted stripe has complete counts for its rows, so it
    applies ``min_count`` within the task.
    """
    ranked = global_rank(
        items.select("item", "baskets"), [], [desc("baskets"), "item"], "code", "size"
    )
    item_codes = materialize(ranked.withColumn("code", expr("CAST(code - 1 AS int)")))
    num_items, num_occurrences = item_codes.selectExpr(
        "greatest(count(*), 1)", "coalesce(sum(baskets), 0)"
    ).first()
    baskets_per_task = baskets_per_task or max(
        _MIN_BASKETS_PER_TASK, num_occurrences // shuffle_partitions(item_codes)
    )
    num_stripes = math.ceil(num_items / max(1, cells_per_task // num_items))
    shard_counts = item_codes.groupBy(expr(f"code % {num_stripes} AS stripe")).agg(
        expr(f"ceil(sum(baskets) / {baskets_per_task}) AS shards")
    )
    # Each pair is counted in the row of its less frequent item, so a basket's most frequent item can be skipped.
    owner_stripes_expr = f"reverse(transform(slice(codes, 2, size(codes)), code -> code % {num_stripes}))"
    truncated_codes_expr = "slice(codes, 1, size(codes) + 1 - int(array_position(owners, stripe))) AS codes"
    encoded = basket_items.join(item_codes.select("item", "code"), "item").select(
        "basket_id", "code"
    )
    sorted_codes = sort_array(collect_list("code")).alias("codes")
    striped_baskets = (
        aggregate_in_chunks(
            encoded,
            ["basket_id"],
            lambda chunk: chunk.groupBy("basket_id").agg(sorted_codes),
        )
        .withColumn("owners", expr(owner_stripes_expr))
        .withColumn("stripe", explode(array_distinct("owners")))
        .join(lookup_side(shard_counts), "stripe")
        .selectExpr(
            "stripe",
            "shards",
            "pmod(xxhash64(basket_id), shards) AS shard",
            truncated_codes_expr,
        )
    )

    def count_stripe(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        stripe = key[0].as_py()
        num_shards = key[1].as_py()
        matrix = np.zeros(math.ceil(num_items / num_stripes) * num_items, np.int64)
        for batch in batches:
            code_lists = batch.column("codes")
            codes = code_lists.flatten().to_numpy().astype(np.int64)
            offsets = code_lists.offsets.to_numpy()
            owned_idx = np.flatnonzero(codes % num_stripes == stripe)
            # Pair each item owned by this stripe with every item that precedes it in its basket.
            basket_starts = (offsets - offsets[0])[
                pc.list_parent_indices(code_lists).to_numpy()[owned_idx]
            ]
            chunk_ids = np.cumsum(owned_idx - basket_starts) // _CELLS_PER_STEP
            for chunk in np.split(
                np.arange(len(owned_idx)), np.flatnonzero(np.diff(chunk_ids)) + 1
            ):
                lengths = owned_idx[chunk] - basket_starts[chunk]
                paired_idx = np.arange(lengths.sum()) + np.repeat(
                    owned_idx[chunk] - np.cumsum(lengths), lengths
                )
                np.add.at(
                    matrix,
                    np.repeat(
                        codes[owned_idx[chunk]] // num_stripes * num_items, lengths
                    )
                    + codes[paired_idx],
                    1,
                )
        cells = np.flatnonzero(matrix >= (max(min_count, 1) if num_shards == 1 else 1))
        yield pa.record_batch(
            {
                "code_1": cells // num_items * num_stripes + stripe,
                "code_2": cells % num_items,
                "n": matrix[cells],
            }
        )

    def build_item_lookup(side: int) -> DataFrame:
        return item_codes.selectExpr(
            f"code AS code_{side}", f"struct(item, baskets) AS side_{side}"
        )

    return (
        striped_baskets.repartition(
            max(shuffle_partitions(striped_baskets), num_occurrences // PIECE_ROWS),
            "stripe",
            "shards",
            "shard",
        )
        .groupBy("stripe", "shards", "shard")
        .applyInArrow(count_stripe, "code_1 bigint, code_2 bigint, n bigint")
        .groupBy("code_1", "code_2")
        .agg(F.sum("n").alias("baskets"))
        .filter(f"baskets >= {min_count}")
        .join(build_item_lookup(1), "code_1")
        .join(build_item_lookup(2), "code_2")
        .selectExpr(
            "baskets", "least(side_1, side_2) AS one", "greatest(side_1, side_2) AS two"
        )
        .select("one.item", "two.item", "baskets", "one.baskets", "two.baskets")
        .toDF(*_PAIR_COLUMNS)
    )

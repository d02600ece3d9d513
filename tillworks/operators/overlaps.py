"""Exact overlaps between item sets and owners' items, without materializing a row per (set, owner) pair.

``sets`` has ``group``, ``set_id`` and an array of distinct ``items``. ``owners`` has ``group``, ``owner`` and the same
kind of array. IDs and items are bigints. Sets are only compared with owners in the same group, and ``group`` is
expected to have low cardinality.

When an item belongs to many sets and many owners, the number of overlapping pairs grows with the product of the two
table sizes. Each group is therefore partitioned into tiles, each pairing a band of sets with a block of owners. Tasks
aggregate a tile's pairs on the fly, so only CPU time grows with the pair count. The Arrow UDFs are defined as closures
so that executors need NumPy and Arrow but not this package.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, pmod, size, xxhash64

from tillworks.operators.ordering import top_k_per_group
from tillworks.operators.tabulation import create_local_table

# Approximate maximum number of items a task receives from each input.
TILE_SIZE = 8_000_000

_MIN_BLOCK_SIZE = 500_000
_BITS_PER_STEP = 1 << 29


def compute_set_reach(
    sets: DataFrame, owners: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Compute ``reach`` per ``group`` and ``set_id``: the number of owners with at least one item in the set.

    Both inputs should be materialized. Each task builds one owner bitmap per item and takes the popcount of the union
    of each set's bitmaps.
    """

    def count_tile_reach(band: pa.Table, block: pa.Table) -> pa.Table:
        set_items = band["items"].combine_chunks()
        encoded = set_items.flatten().dictionary_encode()
        num_items = len(encoded.dictionary)
        codes_by_set = np.split(
            encoded.indices.to_numpy(), np.cumsum(set_items.value_lengths().to_numpy())
        )[:-1]
        reach = np.zeros(len(codes_by_set), np.int64)
        chunk_size = max(64, _BITS_PER_STEP // (num_items + 1))
        for start in range(0, block.num_rows, chunk_size):
            owner_items = block["items"].slice(start, chunk_size).combine_chunks()
            # Map items that are not in any set to an extra sentinel row at the end.
            codes = (
                pc.index_in(owner_items.flatten(), encoded.dictionary)
                .fill_null(num_items)
                .to_numpy()
            )
            owner_idx = np.repeat(
                np.arange(len(owner_items), dtype=np.uint64),
                owner_items.value_lengths().to_numpy(),
            )
            bitmaps = np.zeros(
                (num_items + 1, math.ceil(len(owner_items) / 64)), np.uint64
            )
            np.bitwise_or.at(bitmaps, (codes, owner_idx // 64), 1 << owner_idx % 64)
            for i, set_codes in enumerate(codes_by_set):
                reach[i] += np.bitwise_count(
                    np.bitwise_or.reduce(bitmaps.take(set_codes, axis=0))
                ).sum(dtype=np.int64)
        return band.select(["group", "set_id"]).append_column("reach", pa.array(reach))

    inputs = sets.select("group", "set_id", "items"), owners.select(
        "group", "owner", "items"
    )
    partial_counts = _reduce_tiles(
        *inputs,
        count_tile_reach,
        "group bigint, set_id bigint, reach bigint",
        tile_size,
    )
    return partial_counts.groupBy("group", "set_id").agg(F.sum("reach").alias("reach"))


def top_k_sets_by_weight(
    sets: DataFrame, owners: DataFrame, k: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each owner's top ``k`` sets in its group by total ``weight`` of overlapping items, with their ``rank``.

    Both inputs should be materialized. ``owners`` also needs an array of bigint ``weights``, one per item, and ``sets``
    a bigint ``priority``. Ties, including at weight 0, are broken by higher priority and then by smaller ``set_id``.
    """

    def select_tile_top_k(band: pa.Table, block: pa.Table) -> pa.Table:
        band = band.sort_by(
            [("priority", "descending"), ("set_id", "ascending")],
            null_placement="at_start",
        )
        set_items = band["items"].combine_chunks()
        owner_items = block["items"].combine_chunks()
        encoded = set_items.flatten().dictionary_encode()
        num_items = len(encoded.dictionary)
        set_codes = encoded.indices.to_numpy()
        # Build an inverted index from item to sets. Items not in any set map to an extra empty entry at the end.
        set_counts = np.bincount(set_codes, minlength=num_items + 1)
        postings = pc.list_parent_indices(set_items).to_numpy()[
            np.argsort(set_codes, kind="stable")
        ]
        sets_by_item = np.split(postings, np.cumsum(set_counts))
        codes = (
            pc.index_in(owner_items.flatten(), encoded.dictionary)
            .fill_null(num_items)
            .to_numpy()
        )
        weights = block["weights"].combine_chunks().flatten().to_numpy()
        offsets = np.append(0, np.cumsum(owner_items.value_lengths().to_numpy()))

        tile_k = max(0, min(k, band.num_rows))
        top_sets = np.tile(np.arange(tile_k), (block.num_rows, 1))
        top_weights = np.zeros_like(top_sets)
        for owner_idx in np.flatnonzero(np.diff(offsets)) if tile_k else ():
            owner_slice = slice(offsets[owner_idx], offsets[owner_idx + 1])
            totals = np.zeros(band.num_rows, np.int64)
            matched_sets = np.concatenate(
                [sets_by_item[code] for code in codes[owner_slice].tolist()]
            )
            np.add.at(
                totals,
                matched_sets,
                np.repeat(weights[owner_slice], set_counts[codes[owner_slice]]),
            )
            # Sets are in tie-break order, so a later set must exceed the k-th largest weight among the leading sets.
            leading_totals = totals[: tile_k * 32]
            threshold = np.partition(leading_totals, -tile_k)[-tile_k]
            candidates = np.concatenate(
                [
                    np.flatnonzero(totals > threshold),
                    np.flatnonzero(leading_totals == threshold)[:tile_k],
                ]
            )
            top_sets[owner_idx] = candidates[
                np.argsort(-totals[candidates], kind="stable")[:tile_k]
            ]
            top_weights[owner_idx] = totals[top_sets[owner_idx]]
        return (
            band.select(["group", "set_id", "priority"])
            .take(top_sets.ravel())
            .append_column(
                "owner",
                block["owner"].take(np.repeat(np.arange(block.num_rows), tile_k)),
            )
            .append_column("weight", pa.array(top_weights.ravel()))
        )

    inputs = sets.select("group", "set_id", "priority", "items"), owners.select(
        "group", "owner", "items", "weights"
    )
    schema = "group bigint, set_id bigint, priority bigint, owner bigint, weight bigint"
    partial_top_k = _reduce_tiles(*inputs, select_tile_top_k, schema, tile_size)
    return top_k_per_group(
        partial_top_k,
        k,
        ["group", "owner"],
        [desc("weight"), desc("priority"), "set_id"],
    )


def _reduce_tiles(
    sets: DataFrame,
    owners: DataFrame,
    reduce_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_size: int,
) -> DataFrame:
    """Cogroup sets and owners by tile, and apply ``reduce_fn`` to each tile's band of sets and block of owners.

    Each (set, owner) pair in a group falls in exactly one tile. Blocks are about the same size as bands, so
    replicating a band shuffles no more data than the owner blocks it is paired with.
    """

    def collect_group_sizes(df: DataFrame) -> dict[int, int]:
        return dict(df.groupBy("group").agg(F.sum(size("items") + 1)).collect())

    owner_group_sizes, grid_rows, num_tiles = collect_group_sizes(owners), [], 0
    for group, set_group_size in collect_group_sizes(sets).items():
        num_bands = math.ceil(set_group_size / tile_size)
        num_blocks = math.ceil(
            owner_group_sizes.get(group, 1)
            / min(tile_size, max(set_group_size, _MIN_BLOCK_SIZE))
        )
        grid_rows.append((group, num_tiles, num_bands, num_blocks))
        num_tiles += num_bands * num_blocks
    grid = broadcast(
        create_local_table(
            sets.sparkSession,
            grid_rows,
            "group bigint, first_tile int, bands int, blocks int",
        )
    )

    def partition_by_tile(
        df: DataFrame, key: str, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        return (
            df.join(grid, "group")
            .withColumn(salt_col, pmod(xxhash64(key), f"{salt_col}s"))
            .withColumn(
                other_salt_col, expr(f"explode(sequence(0, {other_salt_col}s - 1))")
            )
            .select(
                *df.columns, expr("int(first_tile + band * blocks + block) AS tile")
            )
            .repartitionById(max(num_tiles, 1), "tile")
        )

    tiled_sets = partition_by_tile(sets, "set_id", "band", "block")
    tiled_owners = partition_by_tile(owners, "owner", "block", "band")
    return (
        tiled_sets.groupBy("tile")
        .cogroup(tiled_owners.groupBy("tile"))
        .applyInArrow(reduce_fn, schema)
    )

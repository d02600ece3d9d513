"""Pairwise comparison within arbitrarily large groups, split into tiles of bounded size.

Each tile is compared as a single matrix within a task and emits at most one row per member, never one per pair.
Members have a ``group``, an integer ``id`` and a ``load``: the fraction of a block that their data occupies.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, expr

from tillworks.llm.batches import as_objects
from tillworks.llm.shipping import ship_package
from tillworks.runtime import materialize, spread

# Takes a batch of complete tiles and the row slice of each tile.
TileFunction = Callable[[pa.RecordBatch, list[slice]], pa.RecordBatch]

# Takes two arrays of member data and returns a boolean matrix of matching pairs.
PairwiseComparator = Callable[[np.ndarray, np.ndarray], np.ndarray]

_NO_ROOT = np.iinfo(np.int64).max


def assign_tiles(members_df: DataFrame) -> DataFrame:
    """Add a ``tile`` column, replicating rows so that each left-right pair in a group shares exactly one tile.

    The ``on_left`` column determines each member's side. Groups with members on only one side are dropped.
    """
    block_counts_df = members_df.groupBy("group").agg(
        expr("ceil(sum(IF(on_left, load, 0))) AS left_blocks"),
        expr("ceil(sum(IF(on_left, 0, load))) AS right_blocks"),
    )
    return (
        members_df.join(
            materialize(block_counts_df.filter("left_blocks > 0 AND right_blocks > 0")),
            "group",
        )
        .withColumn(
            "own", expr("pmod(xxhash64(id), IF(on_left, left_blocks, right_blocks))")
        )
        .withColumn(
            "other",
            expr("explode(sequence(0L, IF(on_left, right_blocks, left_blocks) - 1))"),
        )
        .select(
            *members_df.columns,
            expr(
                "xxhash64(group, IF(on_left, own, other), IF(on_left, other, own)) AS tile"
            )
        )
    )


def map_tiles(members_df: DataFrame, tile_fn: TileFunction, schema: str) -> DataFrame:
    """Repartition by tile and apply ``tile_fn`` to batches of tiles, since most tiles have only a few rows."""
    ship_package(members_df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (tile_fn(batch, tiles) for batch, tiles in _iter_complete_tiles(batches))

    return (
        spread(members_df, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )


def _iter_complete_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    pending = []
    for input_batch in batches:
        batch = pa.concat_batches([*pending, input_batch])
        tile_ids = batch["tile"].to_numpy()
        starts = [0, *(np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1).tolist()]
        if starts[-1]:
            yield batch[: starts[-1]], [slice(*bounds) for bounds in pairwise(starts)]
        pending = [batch[starts[-1] :]]
    for batch in pending:
        yield batch, [slice(0, batch.num_rows)]


def min_reachable_ids(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each left and right vertex of a bipartite graph with the minimum id in its connected component."""
    while True:
        right = np.minimum(
            right, np.where(adjacency, left[:, None], _NO_ROOT).min(axis=0)
        )
        updated_left = np.minimum(
            left, np.where(adjacency, right, _NO_ROOT).min(axis=1)
        )
        if (updated_left == left).all():
            return left, right
        left = updated_left


def build_spanning_edges(
    members_df: DataFrame, data_df: DataFrame, compare: PairwiseComparator
) -> DataFrame:
    """Return edges (``id``, ``root``) giving the same connected components as an all-pairs comparison per group.

    ``data_df`` holds the ``id`` and ``data`` of each member. Large groups are first split into blocks, with one pivot
    member replicated to every block. Members connected to the pivot within their block are marked ``settled``, so a
    dense cluster of near-duplicates takes linear time. Only the remaining members are compared with their whole group.
    """
    group_stats_df = members_df.groupBy("group").agg(
        count("*").alias("members"),
        expr("ceil(sum(load)) AS blocks"),
        expr("min_by(id, xxhash64(id, group)) AS pivot"),
    )
    block_ids_expr = (
        "IF(id = pivot, sequence(0L, blocks - 1), array(pmod(xxhash64(id), blocks)))"
    )
    blocks_df = (
        members_df.join(materialize(group_stats_df.filter("members > 1")), "group")
        .withColumn("block", explode(expr(block_ids_expr)))
        .join(data_df, "id")
        .selectExpr(
            "xxhash64(group, block) AS tile",
            "group",
            "id",
            "load",
            "pivot",
            "blocks > 1 AS divided",
            "data",
        )
    )

    def compare_within_blocks(
        batch: pa.RecordBatch, tiles: list[slice]
    ) -> pa.RecordBatch:
        ids = batch["id"].to_numpy()
        pivots = batch["pivot"].to_numpy()
        values = as_objects(batch["data"])
        roots, pivot_roots = ids.copy(), pivots.copy()
        for tile in tiles:
            roots[tile], _ = min_reachable_ids(
                compare(values[tile], values[tile]), ids[tile], ids[tile]
            )
            pivot_roots[tile] = roots[tile][np.argmax(ids[tile] == pivots[tile])]
        passthrough_cols = {
            name: batch[name] for name in ("group", "id", "load", "divided")
        }
        return pa.record_batch(
            {**passthrough_cols, "root": roots, "settled": roots == pivot_roots}
        )

    def compare_across_blocks(
        batch: pa.RecordBatch, tiles: list[slice]
    ) -> pa.RecordBatch:
        roots = batch["id"].to_numpy().copy()
        values = as_objects(batch["data"])
        for left, right in iter_tile_side_indices(batch, tiles):
            adjacency = compare(values[left], values[right])
            roots[left], roots[right] = min_reachable_ids(
                adjacency, roots[left], roots[right]
            )
        return pa.record_batch({"id": batch["id"], "root": roots})

    schema = "group bigint, id bigint, load double, divided boolean, root bigint, settled boolean"
    roots_df = materialize(
        map_tiles(blocks_df, compare_within_blocks, schema).filter(
            "divided OR id != root"
        )
    )
    edges_df = roots_df.select("id", "root")
    unresolved_df = roots_df.filter("divided AND NOT settled")
    if unresolved_df.isEmpty():
        return edges_df
    sides_df = unresolved_df.selectExpr("*", "true AS on_left").union(
        roots_df.filter("divided").selectExpr("*", "false")
    )
    tiles_df = (
        assign_tiles(sides_df)
        .join(data_df, "id")
        .select("tile", "id", "on_left", "data")
    )
    return edges_df.union(
        map_tiles(tiles_df, compare_across_blocks, "id bigint, root bigint")
    )


def iter_tile_side_indices(
    batch: pa.RecordBatch, tiles: list[slice]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right row indices of each tile that has members on both sides."""
    on_left = as_objects(batch["on_left"])
    for tile in tiles:
        row_indices = np.arange(tile.start, tile.stop)
        left = row_indices[on_left[tile]]
        right = row_indices[~on_left[tile]]
        if len(left) and len(right):
            yield left, right

"""Near-duplicate embedding detection using an inverted multi-index and double-precision cosine verification.

Identical vectors are deduplicated first. Each distinct vector is then replicated to the cells it probes and compared
with the vectors indexed there. Large cells are split into tiles. Links within the dense cluster around an index hub
are counted without pairwise comparison.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from tillworks.llm.batches import as_objects, compute_batched_columns, iter_slices
from tillworks.llm.components import connected_components
from tillworks.llm.multi_index import MultiIndex, rescale_rows, normalize_vectors
from tillworks.llm.shipping import ship_package
from tillworks.llm.tiles import (
    assign_tiles,
    map_tiles,
    iter_tile_side_indices,
    min_reachable_ids,
)
from tillworks.runtime import materialize

_VECTORS_PER_BLOCK = 1024
_COMPONENTS_PER_SLICE = 1 << 17
_SAMPLES_PER_CODEWORD = 8


def near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.99,
    cell_size: int = 128,
    sample_size: int = 16_384,
    seed: int = 42,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each row's integer ``id_col``, ``n_links``, ``component_id`` (smallest reachable id) and ``kept`` flag.

    Linked vectors have a cosine similarity of at least ``threshold``. ``recall`` is the target recall for pairs exactly
    at the threshold; it is higher for more similar pairs. The index is fitted on at most ``sample_size`` vectors, with
    one cell per ``cell_size`` distinct vectors, and every row is indexed.

    A vector is never linked if it is null, empty or all zeros, contains a null or non-finite value, or has a null id.
    Vectors of different dimensions are never linked. Duplicate rows are linked to each other, and rows with the same id
    belong to the same component. Other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie strictly between 0 and 1")
    fingerprinted = _fingerprint_vectors(embeddings, id_col, vector_col)
    deduped = materialize(
        fingerprinted.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    indexed = materialize(
        _assign_cells(
            deduped,
            _fit_index(deduped, threshold, recall, cell_size, sample_size, seed),
        )
    )
    links = _link_within_cells(indexed, threshold).unionByName(
        _link_duplicates_and_hub_members(indexed)
    )
    links = materialize(links.filter("links > 0 OR id != root"))
    link_counts = materialize(links.groupBy("node").agg(F.sum("links").alias("links")))
    members = materialize(
        fingerprinted.select("id", "fingerprint")
        .join(
            indexed.join(link_counts, "node").selectExpr(
                "fingerprint", "id AS root", "links"
            ),
            "fingerprint",
            "left",
        )
        .drop("fingerprint")
    )
    components = connected_components(
        links.select("id", "root").union(members.select("id", "root"))
    )
    return (
        members.join(components, expr("id = node"), "left")
        .withColumns(
            {
                "n_links": zeroifnull("links"),
                "component_id": coalesce("component", "id"),
            }
        )
        .select(
            col("id").alias(id_col),
            "n_links",
            "component_id",
            expr("id <=> component_id AS kept"),
        )
    )


def measure_recall(
    embeddings: DataFrame,
    result: DataFrame,
    threshold: float = 0.95,
    queries: int = 2000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float | None:
    """Estimate the recall of a ``near_duplicates`` result, or return None if the sample has no true links.

    Up to ``queries`` rows are sampled by id hash and compared with all rows by brute force. Ids must be unique.
    """
    ship_package(embeddings.sparkSession)
    valid_df = (
        _fingerprint_vectors(embeddings, id_col, vector_col)
        .filter("fingerprint IS NOT NULL")
        .select("id", "vector")
    )
    sample = materialize(valid_df.orderBy(xxhash64("id")).limit(queries))
    queries_bc = embeddings.sparkSession.sparkContext.broadcast(
        as_objects(sample.toArrow()["vector"])
    )

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_groups = _group_by_dimension(queries_bc.value)
        for batch in batches:
            for groups in map(
                _group_by_dimension,
                map(as_objects, iter_slices(batch["vector"], _COMPONENTS_PER_SLICE)),
            ):
                matches = sum(
                    _cosine_similarity_mask(
                        query_groups[dim], groups[dim], threshold
                    ).sum()
                    for dim in query_groups.keys() & groups.keys()
                )
                yield pa.record_batch({"matches": [int(matches)]})

    matches = (
        valid_df.select("vector")
        .mapInArrow(count_matches, "matches bigint")
        .agg(F.sum("matches"))
        .first()[0]
    )
    true_links = (matches or 0) - len(queries_bc.value)
    found_links = (
        result.join(broadcast(sample), result[id_col] == sample.id, "left_semi")
        .agg(F.sum("n_links"))
        .first()[0]
    )
    return found_links / true_links if true_links else None


def _group_by_dimension(vectors: np.ndarray) -> dict[int, np.ndarray]:
    dims = np.array([len(vector) for vector in vectors])
    return {dim: vectors[dims == dim] for dim in np.unique(dims)}


def _fingerprint_vectors(
    embeddings: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    """Return ``id``, ``vector`` and a 128-bit ``fingerprint`` of the vector, null for rows that cannot be linked."""
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    is_valid = f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    return embeddings.select(
        col(id_col).cast("bigint").alias("id"), col(vector_col).alias("vector")
    ).withColumn(
        "fingerprint",
        expr(
            f"IF({is_valid}, struct(xxhash64(1, vector) AS high, xxhash64(2, vector) AS low), NULL)"
        ),
    )


def _fit_index(
    deduped: DataFrame,
    threshold: float,
    recall: float,
    cell_size: int,
    sample_size: int,
    seed: int,
) -> MultiIndex:
    num_vectors = deduped.count()
    hash_bucket = pmod(xxhash64("fingerprint", lit(seed)), lit(max(num_vectors, 1)))
    sample = (
        deduped.filter(hash_bucket < sample_size)
        if num_vectors > sample_size
        else deduped
    )
    vectors = as_objects(
        sample.orderBy("fingerprint")
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
    )
    if not len(vectors):
        return MultiIndex(
            threshold, (np.zeros((1, 1)), np.zeros((1, 1))), hubs=np.zeros((0, 2))
        )
    dim, training_vectors = max(
        _group_by_dimension(vectors).items(), key=lambda item: len(item[1])
    )
    num_codewords = math.ceil(
        min(
            math.sqrt(num_vectors / cell_size),
            len(training_vectors) / _SAMPLES_PER_CODEWORD,
        )
    )
    return MultiIndex.fit(
        normalize_vectors(training_vectors, max(dim, 2)),
        num_codewords,
        threshold,
        recall,
        seed,
    )


def _assign_cells(deduped: DataFrame, index: MultiIndex) -> DataFrame:
    """Add the ``cells`` that each vector probes, starting with its home cell, and its ``hub`` (-1 if none)."""
    index_bc = deduped.sparkSession.sparkContext.broadcast(index)

    def assign_batch(values: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        vectors = normalize_vectors(as_objects(values), index_bc.value.dimension)
        matches_dimension = (
            values.value_lengths().to_numpy() == index_bc.value.dimension
        )
        return index_bc.value.visits(vectors), np.where(
            matches_dimension, index_bc.value.hub_of(vectors), -1
        )

    schema = "cells array<bigint>, hub bigint"
    return deduped.withColumns(
        compute_batched_columns(
            deduped.sparkSession,
            col("vector"),
            assign_batch,
            schema,
            _COMPONENTS_PER_SLICE,
        )
    )


def _link_duplicates_and_hub_members(indexed: DataFrame) -> DataFrame:
    """Count each vector's links to its exact duplicates and to the other members of its hub cluster."""
    hub_stats = (
        indexed.filter("hub >= 0")
        .groupBy("hub")
        .agg(F.sum("copies").alias("crowd"), F.min("id").alias("first"))
    )
    return indexed.join(broadcast(hub_stats), "hub", "left").selectExpr(
        "node",
        "id",
        "coalesce(first, id) AS root",
        "coalesce(crowd, copies) - 1 AS links",
    )


def _link_within_cells(indexed: DataFrame, threshold: float) -> DataFrame:
    """Link the vectors that probe each cell to similar candidates indexed in it.

    Each cell's candidates are grouped into hub members and non-members. Hub members probe only the non-members.
    """
    common_cols = (
        "node",
        "id",
        "copies",
        "vector",
        "cells[0] AS home",
        f"1D / {_VECTORS_PER_BLOCK} AS load",
    )
    candidates = indexed.selectExpr(
        *common_cols,
        "false AS on_left",
        "cells",
        "cells[0] AS cell",
        "hub >= 0 AS crowded",
    )
    probes = (
        indexed.withColumn("cell", explode("cells"))
        .withColumn(
            "crowded", expr("explode(IF(hub < 0, array(false, true), array(false)))")
        )
        .selectExpr(*common_cols, "true AS on_left", "NULL AS cells", "cell", "crowded")
    )
    members = candidates.union(probes).withColumn(
        "group", xxhash64("cell", "crowded", size("vector"))
    )
    tiles = assign_tiles(members).drop("group", "load", "cell", "crowded")
    return map_tiles(
        tiles,
        partial(_verify_candidates, threshold),
        "node bigint, id bigint, root bigint, links bigint",
    )


def _verify_candidates(
    threshold: float, batch: pa.RecordBatch, tiles: list[slice]
) -> pa.RecordBatch:
    nodes, home_cells, copies = (
        batch[name].to_numpy() for name in ("node", "home", "copies")
    )
    vectors = as_objects(batch["vector"])
    cells = as_objects(batch["cells"])
    roots = batch["id"].to_numpy().copy()
    link_counts = np.zeros(batch.num_rows, np.int64)
    for probes, candidates in iter_tile_side_indices(batch, tiles):
        adjacency = _cosine_similarity_mask(
            vectors[probes], vectors[candidates], threshold
        )
        adjacency &= nodes[probes, None] != nodes[candidates]
        if not adjacency.any():
            continue
        roots[probes], roots[candidates] = min_reachable_ids(
            adjacency, roots[probes], roots[candidates]
        )
        # Two vectors that probe each other's home cells are compared twice, and each counts the link as the probe.
        # Otherwise the pair is compared only once, so the candidate must also count the link here.
        link_counts[probes] = adjacency @ copies[candidates]
        for j in np.flatnonzero(adjacency.any(axis=0)):
            matches = probes[adjacency[:, j]]
            link_counts[candidates[j]] = copies[matches][
                ~np.isin(home_cells[matches], cells[candidates[j]])
            ].sum()
    return pa.record_batch(
        {"node": nodes, "id": batch["id"], "root": roots, "links": link_counts}
    )


def _cosine_similarity_mask(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    a, b = (
        rescale_rows(np.concatenate(side).reshape(len(side), -1))
        for side in (left, right)
    )
    return (
        a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
        >= threshold
    )

"""Near-duplicate detection with b-bit MinHash (Li and König, WWW 2010), verified against the full shingle sets.

1. Compute each text's shingle-set digest, LSH band keys, and a signature from the low bits of its MinHash values.
2. Group exact duplicates by digest and keep one representative per group.
3. Compare representatives that share a band key by counting the differing bits in their signatures.
4. Fetch the texts of the remaining candidates only, and verify them by intersecting their shingle sets.
5. Merge the verified edges into connected components.

Steps 3 and 4 are tiled, so buckets are never capped and do not need to fit in a single task.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillworks.llm.batches import as_objects, compute_batched_columns
from tillworks.llm.columns import WORD_PATTERN, text_or_empty, unique_column_name
from tillworks.llm.components import connected_components
from tillworks.llm.tiles import build_spanning_edges
from tillworks.runtime import materialize, shuffle_partitions

_SIGNATURES_PER_BLOCK = 512
_SETS_PER_BLOCK = 128
_SHINGLES_PER_BLOCK = 500_000
_SHINGLES_PER_CHUNK = 1024

# A pair remains a candidate if its estimated similarity is at most this many standard deviations below the threshold.
_TOLERATED_DEVIATIONS = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and operations for candidate generation and near-duplicate verification.

    Texts are split on ASCII whitespace, with A-Z lowercased. A shingle set holds the distinct 64-bit hashes of every
    ``shingle_words`` consecutive words; a shorter text is a single shingle. Two texts match if their Jaccard similarity
    is at least ``threshold``. Signatures keep ``bits`` bits from each of ``permutations`` MinHash values. LSH bands are
    as wide as possible while keeping the false negative rate at the threshold no higher than ``miss_rate``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    permutations: int = 256
    bits: int = 2
    miss_rate: float = 1e-5
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.permutations % 64
            or not 1 <= self.bits <= 32
        ):
            raise ValueError(
                "Expected a threshold in (0, 1], a multiple of 64 permutations and 1 to 32 bits"
            )

    @cached_property
    def band_width(self) -> int:
        """The number of MinHash values per LSH band."""
        widths = range(self.permutations, 0, -1)
        return next(
            (
                r
                for r in widths
                if (1 - self.threshold**r) ** (self.permutations // r) <= self.miss_rate
            ),
            1,
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(
                1 << 64, size=self.permutations, dtype=np.uint64
            )
            | 1
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted distinct shingle hashes of a UTF-8 text."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for position in range(1, width):
            hashes = (
                hashes * self._multipliers[0]
                + word_hashes[position : position + len(hashes)]
            )
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash value for each permutation, rehashed so that its low bits are uniform."""
        values = (shingles >> 32).astype(np.uint32) | 1
        multipliers = self._multipliers.astype(np.uint32)
        min_hashes = np.full(self.permutations, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), _SHINGLES_PER_CHUNK):
            permuted = values[start : start + _SHINGLES_PER_CHUNK, None] * multipliers
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return min_hashes * self._multipliers >> 32

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band for each row of MinHash values."""
        num_used = self.permutations - self.permutations % self.band_width
        return (
            (min_hashes * self._multipliers)[:, :num_used]
            .reshape(len(min_hashes), -1, self.band_width)
            .sum(axis=2)
        )

    def signatures(self, min_hashes: np.ndarray) -> list[bytes]:
        """Pack each row of MinHash values into a signature of bit planes, least significant plane first."""
        bit_planes = [
            np.packbits((min_hashes >> bit & 1).astype(bool), axis=1)
            for bit in range(self.bits)
        ]
        return [row.tobytes() for row in np.hstack(bit_planes)]

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the pairwise Jaccard similarity of left and right signatures, corrected for random collisions."""
        left_bits, right_bits = (
            np.frombuffer(b"".join(s), np.uint64).reshape(len(s), self.bits, -1).T
            for s in (left, right)
        )
        mismatches = np.bitwise_or.reduce(
            np.bitwise_xor(left_bits[..., None], right_bits[..., None, :], order="C"),
            axis=1,
        )
        return 1 - np.bitwise_count(mismatches).sum(axis=0) / (
            self.permutations * (1 - 0.5**self.bits)
        )

    def look_alike(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of candidate signature pairs whose shingle sets could meet the threshold."""
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        std_dev = math.sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )
        return (
            self.estimate(left, right)
            >= self.threshold - _TOLERATED_DEVIATIONS * std_dev
        )

    def are_alike(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of shingle-set pairs that meet the Jaccard threshold, using exact arithmetic."""
        intersection = _intersection_sizes(left, right)
        union = np.add.outer(list(map(len, left)), list(map(len, right))) - intersection
        threshold = Fraction(self.threshold).limit_denominator()
        return intersection * threshold.denominator >= union * threshold.numerator


def _intersection_sizes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices over chunks of the shared shingles."""
    shingles = np.concatenate([*left, *right])
    set_ids = np.repeat(
        np.arange(len(left) + len(right)), [*map(len, left), *map(len, right)]
    )
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    set_ids = set_ids[order]
    is_first = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    on_both_sides = (set_ids[is_first] < len(left)) & (
        set_ids[np.roll(is_first, -1)] >= len(left)
    )
    is_shared = on_both_sides[np.cumsum(is_first) - 1]
    set_ids = set_ids[is_shared]
    shingle_ids = np.cumsum(is_first[is_shared]) - 1

    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, on_both_sides.sum(), _SHINGLES_PER_CHUNK):
        chunk = slice(
            *np.searchsorted(shingle_ids, [start, start + _SHINGLES_PER_CHUNK])
        )
        incidence = np.zeros((len(left) + len(right), _SHINGLES_PER_CHUNK), np.float32)
        incidence[set_ids[chunk], shingle_ids[chunk] - start] = 1
        sizes += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return sizes


def near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near duplicates, returning the integer ``key``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    ``component_id`` is the smallest key in the row's connected component, and ``kept`` marks the rows with that key.
    Null or blank texts have no shingles and never match. Rows that share a key are treated as one document, which
    matches anything that any of its texts matches. Rows with a null key never match and are always kept. Other columns
    are ignored.
    """
    texts = docs.select(
        col(key).cast("bigint").alias("id"),
        text_or_empty(text).cast("binary").alias("text"),
    )
    sketches = materialize(_compute_sketches(texts, minhash))
    valid_sketches = sketches.filter("n_shingles > 0 AND id IS NOT NULL")
    representatives = materialize(
        valid_sketches.groupBy("digest").agg(
            F.min("id").alias("id"),
            count("*").alias("members"),
            first("bands").alias("bands"),
            first("signature").alias("signature"),
        )
    )
    exact_edges = _link_exact_duplicates(valid_sketches, representatives)

    buckets = representatives.select(
        explode("bands").alias("group"),
        "id",
        lit(1 / _SIGNATURES_PER_BLOCK).alias("load"),
    )
    candidate_edges = build_spanning_edges(
        buckets,
        representatives.selectExpr("id", "signature AS data"),
        minhash.look_alike,
    )
    candidates = materialize(
        _build_shingle_sets(
            texts.join(connected_components(candidate_edges).toDF("id", "group"), "id"),
            minhash,
        )
    )
    verified_edges = build_spanning_edges(
        candidates.drop("data"), candidates.select("id", "data"), minhash.are_alike
    )

    return (
        sketches.join(
            connected_components(verified_edges.union(exact_edges)),
            expr("id = node"),
            "left",
        )
        .withColumn("component_id", coalesce("component", "id"))
        .select(
            col("id").alias(key),
            "n_shingles",
            "component_id",
            expr("id <=> component_id AS kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicates`` keeps, preserving all columns.

    Rows that share a key are deduplicated to the one whose text sorts first. All rows with a null key are kept.
    """
    duplicate_key_col = unique_column_name(docs, "loser")
    row_number_col = unique_column_name(docs, "place")
    duplicate_keys = (
        near_duplicates(docs, minhash, key, text)
        .filter("NOT kept")
        .select(col(key).alias(duplicate_key_col))
        .distinct()
    )
    return (
        docs.filter(isnotnull(key))
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key).orderBy(asc_nulls_last(text))),
        )
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
        .join(duplicate_keys, col(key) == col(duplicate_key_col), "left_anti")
        .union(docs.filter(isnull(key)))
    )


def _link_exact_duplicates(
    sketches: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Link each ``id`` in a group of identical shingle sets to the group's representative, ``root``.

    The join is salted to spread skewed groups across all tasks. Each root is replicated only for the salts in use.
    """
    salted = sketches.select(
        "id", "digest", pmod(xxhash64("id"), shuffle_partitions(sketches)).alias("salt")
    )
    roots = representatives.filter("members > 1").selectExpr("digest", "id AS root")
    salted_roots = salted.select("digest", "salt").distinct().join(roots, "digest")
    return salted.join(salted_roots, ["digest", "salt"]).select("id", "root")


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> tuple[list, ...]:
        shingle_sets = [minhash.shingles(text) for text in as_objects(batch)]
        min_hashes = np.stack([minhash.minima(shingles) for shingles in shingle_sets])
        bands = list(minhash.band_keys(min_hashes).view(np.int64))
        return (
            list(map(len, shingle_sets)),
            list(map(xxh3_128_digest, shingle_sets)),
            bands,
            minhash.signatures(min_hashes),
        )

    schema = "n_shingles bigint, digest binary, bands array<bigint>, signature binary"
    return texts.withColumns(
        compute_batched_columns(texts.sparkSession, col("text"), sketch_batch, schema)
    ).drop("text")


def _build_shingle_sets(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def shingle_batch(batch: pa.Array) -> list[list[np.ndarray]]:
        return [[minhash.shingles(text).view(np.int64) for text in as_objects(batch)]]

    non_blank = texts.filter(col("text").cast("string").rlike(WORD_PATTERN))
    shingle_sets = non_blank.withColumns(
        compute_batched_columns(
            texts.sparkSession, col("text"), shingle_batch, "data array<bigint>"
        )
    )
    load = greatest(
        lit(1 / _SETS_PER_BLOCK), least(size("data") / _SHINGLES_PER_BLOCK, lit(1.0))
    )
    return shingle_sets.drop("text").distinct().withColumn("load", load)

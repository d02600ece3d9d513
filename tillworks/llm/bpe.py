"""Byte-level byte-pair encoding (BPE) implemented as a tree reduction.

Encodings form a monoid: a string can be encoded by encoding its halves and re-encoding around the boundary. This relies
on one invariant: a token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of
its own bytes, because the first merge across a boundary would also occur for that pair in isolation. Once a re-encoded
window forms a valid pair with the token on each side, no token outside the window can change.
"""

import base64
import heapq
import os
import weakref
from array import array
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path
from types import MethodType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.llm.batches import (
    as_objects,
    compute_batched_columns,
    sanitize_utf8,
    lengths_to_offsets,
)

# Standard byte-level BPE pre-tokenization pattern: contractions, then runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points of letters and digits assigned after Unicode 16.0. The ``regex`` module recognizes them, but tiktoken
# does not and splits them as symbols.
_RECENT_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RECENT_CHARACTER = (
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _RECENT_CODE_POINTS
    )
    + "]"
)
_UNASSIGNED = "\uffff"

_LEAF_BYTES = 4
_ALIGNMENT = 64
_MEMO_ENTRIES, _MEMO_KEY_LENGTH = 1 << 17, 64

Tokens = tuple[bytes, ...]


class _MethodCache(dict):
    """A cache of a bound method's results for short keys, cleared when full.

    The instance is held by weak reference, so a worker frees the cache as soon as it releases the tokenizer.
    """

    def __init__(self, method: MethodType, max_entries: int = _MEMO_ENTRIES):
        super().__init__()
        self._compute = method.__func__
        self._owner = weakref.ref(method.__self__)
        self._entries = max_entries

    def __missing__(self, key: str | bytes) -> object:
        value = self._compute(self._owner(), key)
        if len(key) <= _MEMO_KEY_LENGTH:
            if len(self) >= self._entries:
                self.clear()
            self[key] = value
        return value


class Tokenizer:
    """A byte-level BPE tokenizer in which each token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks, self.pattern = dict(ranks), pattern
        self._splitter = regex.compile(pattern)
        self._pieces = _MethodCache(self._packed_ids, 2 * _MEMO_ENTRIES)
        self._subtrees, self._windows = _MethodCache(self.reduce), _MethodCache(
            self.merge
        )

    def __reduce__(self) -> tuple:
        return type(self), (self.ranks, self.pattern)

    @classmethod
    def load(
        cls, file_name: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a rank file with one base64 token and its rank per line. ``folder`` defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], file_name)
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def merge(self, data: bytes) -> Tokens:
        """Encode with standard BPE: repeatedly merge the lowest-ranked adjacent pair, taking the leftmost on ties."""
        ends = list(range(1, len(data) + 1))
        starts = list(range(-1, len(data)))
        pairs = (
            (self.ranks.get(data[start : start + 2]), start)
            for start in range(len(data) - 1)
        )
        merge_heap = sorted(
            (rank, start, start + 1, start + 2)
            for rank, start in pairs
            if rank is not None
        )
        while merge_heap:
            _, start, middle, end = heapq.heappop(merge_heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, 0, start
            if (
                start
                and (rank := self.ranks.get(data[starts[start] : end])) is not None
            ):
                heapq.heappush(merge_heap, (rank, starts[start], start, end))
            if (
                end < len(data)
                and (rank := self.ranks.get(data[start : ends[end]])) is not None
            ):
                heapq.heappush(merge_heap, (rank, start, end, ends[end]))
        return tuple([data[start:end] for start, end in enumerate(ends) if end])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Concatenate two token sequences, re-encoding a window around their boundary.

        The window doubles on a side whenever it does not form a valid pair with the adjacent token there.
        """
        window_cache = self._windows
        if (
            not left
            or not right
            or window_cache[left[-1] + right[0]] == (left[-1], right[0])
        ):
            return left + right
        left_size = right_size = 1
        while True:
            prefix = left[:-left_size]
            suffix = right[right_size:]
            window = window_cache[b"".join(left[-left_size:] + right[:right_size])]
            if prefix and window_cache[prefix[-1] + window[0]] != (
                prefix[-1],
                window[0],
            ):
                left_size *= 2
            elif suffix and window_cache[window[-1] + suffix[0]] != (
                window[-1],
                suffix[0],
            ):
                right_size *= 2
            else:
                return prefix + window + suffix

    def reduce(self, data: bytes) -> Tokens:
        """Recursively encode both halves of ``data`` and join the results."""
        if len(data) <= _LEAF_BYTES:
            return self._windows[data]
        middle = len(data) // 2
        if middle > _ALIGNMENT:
            # Repeated-character tokens have power-of-two lengths, so an aligned split keeps them intact.
            middle -= middle % _ALIGNMENT
        return self.join(self._subtrees[data[:middle]], self._subtrees[data[middle:]])

    def _packed_ids(self, piece: str) -> bytes:
        data = piece.encode()
        tokens = (data,) if data in self.ranks else self.reduce(data)
        return array("i", [self.ranks[token] for token in tokens]).tobytes()

    def _split(self, text: str, has_recent_chars: bool) -> list[str]:
        """Pre-tokenize text with the split pattern, treating characters added after Unicode 16.0 as unassigned."""
        if not has_recent_chars:
            return self._splitter.findall(text, concurrent=False)
        masked = regex.sub(_RECENT_CHARACTER, _UNASSIGNED, text)
        return [
            text[match.start() : match.end()]
            for match in self._splitter.finditer(masked)
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Pre-tokenized pieces are encoded independently, so no merge crosses them."""
        pretokenized = map(
            self._split,
            as_objects(texts),
            as_objects(pc.match_substring_regex(texts, _RECENT_CHARACTER)),
        )
        packed = [
            b"".join(map(self._pieces.__getitem__, pieces)) for pieces in pretokenized
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, packed))) // ids.itemsize, ids
        )

    def decode(self, sequences: pa.ListArray) -> pa.BinaryArray:
        """Decode each sequence of token ids to bytes. Raises ``ValueError`` for a null or out-of-vocabulary id.

        Each sequence's tokens are concatenated by tree reduction, processing all sequences one level at a time.
        """
        vocab_ids, tokens = self._by_id
        nodes = tokens.take(pc.index_in(sequences.flatten(), vocab_ids))
        if nodes.null_count:
            raise ValueError("A token id is null or not in the vocabulary")
        widths = sequences.value_lengths().fill_null(0).to_numpy()
        while (widths > 1).any():
            nodes, widths = _build_parent_level(nodes, widths)
        return nodes.take(
            pa.array(lengths_to_offsets(widths)[:-1], mask=widths == 0)
        ).fill_null(b"")

    @cached_property
    def _by_id(self) -> tuple[pa.Array, pa.Array]:
        return pa.array(self.ranks.values(), pa.int32()), pa.array(
            self.ranks.keys(), pa.binary()
        )


def _build_parent_level(
    nodes: pa.BinaryArray, widths: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Concatenate adjacent node pairs in trees of ``widths`` nodes each, promoting any unpaired node unchanged.

    This is zero-copy: nodes are contiguous in one buffer, so each parent reuses its left child's start offset.
    """
    parent_widths = (widths + 1) // 2
    child_offsets = lengths_to_offsets(widths)
    parent_offsets = lengths_to_offsets(parent_widths)
    left_indices = 2 * np.arange(parent_offsets[-1]) + np.repeat(
        (child_offsets - 2 * parent_offsets)[:-1], parent_widths
    )
    _, offsets_buffer, data = nodes.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(nodes) + 1)[
        np.append(left_indices, len(nodes))
    ]
    return (
        pa.Array.from_buffers(
            pa.binary(), len(left_indices), [None, pa.py_buffer(offsets), data]
        ),
        parent_widths,
    )


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    with_decoded: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Add ``token_ids`` for each full text and, if ``with_decoded`` is set, their ``decoded`` bytes in the same pass.

    Rows are encoded independently, without special tokens. Null or empty text yields an empty array. Existing columns
    with the same names are overwritten.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer_bc.value.encode(texts)
        return [ids, tokenizer_bc.value.decode(ids)] if with_decoded else [ids]

    schema = (
        "token_ids array<int>, decoded binary"
        if with_decoded
        else "token_ids array<int>"
    )
    return docs.withColumns(
        compute_batched_columns(
            docs.sparkSession, sanitize_utf8(text_col), tokenize, schema
        )
    )


def decode(
    encoded: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column, treating null sequences as empty.

    The column is binary because a sequence may end partway through a multi-byte character.
    """
    spark = encoded.sparkSession
    sequences = col(ids_col).cast("array<int>")
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    decoded = compute_batched_columns(
        spark, sequences, lambda ids: [tokenizer_bc.value.decode(ids)], "decoded binary"
    )
    return encoded.withColumns(decoded)

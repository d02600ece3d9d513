"""Test BPE tree reduction against sequential merging and tiktoken, and check that decoding round-trips exactly."""

import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows
from tests.llm import corpus
from tillworks.llm import bpe, queries

DETERMINISTIC_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)


@pytest.fixture(scope="module")
def tokenizer() -> bpe.Tokenizer:
    return bpe.Tokenizer.load(queries.VOCABULARY_FILE)


def make_tiktoken_encoder(tokenizer: bpe.Tokenizer):
    return tiktoken.Encoding(
        "t",
        pat_str=tokenizer.pattern,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )


def reference_bpe_merge(ranks: dict[bytes, int], data: bytes) -> tuple[bytes, ...]:
    parts = [bytes([byte]) for byte in data]
    while candidates := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, index = min(candidates)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return tuple(parts)


def byte_strings(min_size: int, max_size: int) -> st.SearchStrategy[bytes]:
    return st.text("ab", min_size=min_size, max_size=max_size).map(str.encode)


@DETERMINISTIC_SETTINGS
@given(
    st.lists(byte_strings(2, 5), unique=True, min_size=4, max_size=25),
    byte_strings(0, 30),
    byte_strings(0, 30),
    byte_strings(0, 30),
)
def test_join_is_associative_and_matches_reference_for_any_ranks(
    merges, left, middle, right
):
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *merges])
    }
    encoder = bpe.Tokenizer(ranks)
    combined = left + middle + right
    a, b, c = map(encoder.reduce, (left, middle, right))
    assert (
        encoder.join(encoder.join(a, b), c)
        == encoder.join(a, encoder.join(b, c))
        == reference_bpe_merge(ranks, combined)
    )
    assert encoder.reduce(combined) == reference_bpe_merge(ranks, combined)


def test_encode_matches_tiktoken_and_round_trips(tokenizer):
    reference_encode = make_tiktoken_encoder(tokenizer).encode_ordinary

    @DETERMINISTIC_SETTINGS
    @given(
        st.lists(
            st.text(
                st.characters(exclude_categories=["Cs"]) | st.sampled_from(" \n'stl0")
            ),
            max_size=4,
        )
    )
    def check(texts: list[str]) -> None:
        ids = tokenizer.encode(pa.array(texts, pa.string()))
        assert ids.to_pylist() == [reference_encode(text) for text in texts]
        assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]

    check()


def test_pretokenization_matches_tiktoken_for_unicode_planes_with_letters():
    # Each marker merges with any following byte, so the IDs reveal whether a character is in the marker's pre-token.
    tokens = [
        marker + bytes([byte])
        for marker in (b"", b"a", b"0", b"!")
        for byte in range(256)
    ]
    encoder = bpe.Tokenizer({token: rank for rank, token in enumerate(tokens)})
    characters = [
        chr(code_point)
        for code_point in range(4 << 16)
        if not 0xD800 <= code_point < 0xE000
    ]
    for marker in "a0!":
        texts = [
            marker + marker.join(characters[start : start + 512])
            for start in range(0, len(characters), 512)
        ]
        actual, expected = encoder.encode(
            pa.array(texts)
        ).to_pylist(), make_tiktoken_encoder(encoder).encode_ordinary_batch(texts)
        assert [
            hex(ord(text[1]))
            for text, actual_ids, expected_ids in zip(texts, actual, expected)
            if actual_ids != expected_ids
        ] == []


def test_encode_matches_tiktoken_for_long_pretokens(tokenizer):
    texts = [
        " " + "a" * 20_001,
        " " * 5000,
        "=" * 4097,
        "0123456789" * 500,
        corpus.generate_text(1, 3000).replace(" ", ""),
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == make_tiktoken_encoder(
        tokenizer
    ).encode_ordinary_batch(texts)


def test_decode_preserves_token_order_with_unequal_tree_heights(tokenizer):
    id_to_token = {rank: token for token, rank in tokenizer.ranks.items()}

    @DETERMINISTIC_SETTINGS
    @given(
        st.lists(
            st.none() | st.lists(st.integers(0, len(id_to_token) - 1), max_size=40),
            max_size=6,
        )
    )
    def check(sequences: list[list[int] | None]) -> None:
        sliced = pa.array([[1, 2, 3], *sequences], pa.list_(pa.int32()))[1:]
        assert tokenizer.decode(sliced).to_pylist() == [
            b"".join(map(id_to_token.get, ids or [])) for ids in sequences
        ]

    check()


@pytest.mark.parametrize("ids", [[1, None], [-1], [10**6]])
def test_decode_raises_on_unknown_token_id(tokenizer, ids):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        tokenizer.decode(pa.array([ids], pa.list_(pa.int32())))


@pytest.mark.background
def test_token_ids_column_decodes_to_original_text(spark):
    tokenizer = bpe.Tokenizer.load(queries.VOCABULARY_FILE)
    docs = corpus.documents(spark, corpus.EDGE_CASE_TEXTS)
    encoded_df = bpe.encode(corpus.with_conflicting_columns(docs), tokenizer)
    token_ids_df = encoded_df.selectExpr(
        "doc_id", "IF(text IS NULL, NULL, token_ids) AS token_ids"
    )
    expected = [(text or "").encode() for text in corpus.EDGE_CASE_TEXTS]
    assert_rows(
        bpe.decode(token_ids_df, tokenizer).drop("token_ids"), enumerate(expected)
    )


@pytest.mark.background
def test_token_digests_match_tiktoken(spark, odd_corpus):
    encoder = make_tiktoken_encoder(bpe.Tokenizer.load(queries.VOCABULARY_FILE))
    expected = []
    for doc_id, text, *_ in corpus.make_edge_case_tables()["documents"]:
        ids = encoder.encode_ordinary(text or "")
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text or "")
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows(queries.token_digests(spark, odd_corpus), expected)

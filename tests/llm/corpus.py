"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillworks.operators.tabulation import create_local_table

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "toxic": "int32"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}

SYLLABLES = {
    "en": "th er on an re he in ed nd ha",
    "de": "sch ung ei ch keit ö ü ß ver pf",
    "ru": "ст но то на ен ов ни",
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One  TWO\tthree\nfour",
    "one two three four",
    "É é İ ß \u00a0 a\u2003b \x00 \x1c\x85 😀😀 中文",
    "12 345 #*$%&|<>",
    "a a a a",
    "same line\nsame line\n \n \nsame line\r\nother",
)


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate ``n_words`` random words from the syllables of a synthetic language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(
    text: str, seed: int, n_changes: int, replacements: Iterable[str] = ()
) -> str:
    """Replace ``n_changes`` random words with samples from ``replacements``, or with unique new words by default."""
    rng = random.Random(seed)
    words = text.split()
    replacements = list(replacements)
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = (
            rng.choice(replacements) if replacements else f"new{seed}x{index}"
        )
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame from ``texts`` with sequential ``doc_id`` values starting at 0."""
    return create_local_table(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    ).repartition(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    column_names = "id key fact outcome score kept size copies target weight turn place loser group digest node a.b".split()
    return df.withColumns(dict.fromkeys(column_names, lit("extra")))


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all four tables as Parquet and return the output directory. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, duplicate rows, keys and content, and empty and very long values."""
    original = generate_text(1, 200)
    html = f"<p>{generate_text(2, 400)}</p>"
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        original.upper(),
        replace_random_words(original, 1, 1),
        generate_text(3, 30) * 3,
        generate_text(4, 6000),
    ]
    docs = [
        (doc_id, text, "en", f"s{doc_id % 3}", None)
        for doc_id, text in enumerate(texts)
    ]
    docs += [(20 + i, generate_text(i, 80, "de"), "de", "é", 1) for i in range(8)]
    docs += [
        (None, original, "en", "s0", 1),
        (40, generate_text(5, 70), None, None, 1),
        (-7, generate_text(6, 60), "en", "", 1),
    ]
    nan, infinity = float("nan"), float("inf")
    vectors = [None, [], [0, 0, 0], [1, None, 0], [nan, 1, 1], [infinity, 0, 0]]
    vectors += [[1, 0, 0], [2, 0.1, 0], [1, 0], [0, 1, 0]]
    return {
        "documents": [
            *docs,
            docs[10],
            docs[-1],
            (21, generate_text(7, 90), "en", "s1", 1),
        ],
        "labels": [
            (0, 1),
            (10, 0),
            (10, 0),
            (12, None),
            (None, 1),
            (20, 0),
            (20, 1),
            (22, 0),
            (999, 1),
        ],
        "pages": [
            (1, "https://WWW.Example.com/en/a?x=/y#z", html),
            (2, "http://m.example.com/en/", html),
            (2, "http://m.example.com/en/", html),
            (None, "http://notexample.com/en/", html),
            (3, None, None),
            (4, "example.net/es/", ""),
            (5, "ftp://net/fr/é\r\nWARC-Type: x", "é" * 499),
            (6, "http://a.net?/es/", "é" * 499),
            (7, "://É.com", "é" * 500),
            (8, "x://a.org/://b.net/es/", "é" * 500),
            (9, "", "\r\n\r\nWARC/1.1\r\n\x00" * 100_000),
        ],
        "embeddings": [*enumerate(vectors), (None, [1, 0, 0]), (9, [0, 1, 0])],
    }

"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. Every stage except the last preserves the document schema.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tillworks.llm import bpe, minhash, quality, queries, toxicity
from tillworks.llm.columns import text_or_empty
from tillworks.runtime import materialize_step, release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(docs, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including those with null or empty text."""
    return quality.drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (similarity threshold 0.8 over five-word shingles)."""
    return minhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of the word count."""
    return queries.plan_standard_mix(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, a token count and a flag for whether decoding reproduces the text."""
    encoded_df = bpe.encode(
        docs, bpe.Tokenizer.load(queries.VOCABULARY_FILE), with_decoded=True
    )
    round_trip = col("decoded") == text_or_empty("text").cast("binary")
    result_df = encoded_df.withColumns(
        {"n_tokens": size("token_ids").cast("bigint"), "round_trip": round_trip}
    )
    return result_df.drop("text", "decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result as Parquet for the next stage.

    Once a result is written, the stage's temporary tables and the previous stage's output are deleted.
    """
    (_, first_stage), *middle_stages, (_, last_stage) = STAGES
    raw_docs = queries.read_corpus_table(spark, sf_dir, "documents")
    docs = materialize_step(spark, partial(first_stage, spark, raw_docs, sf_dir))
    for _, stage in middle_stages:
        previous_docs = docs
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return last_stage(spark, docs, sf_dir)

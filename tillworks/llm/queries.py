"""Jobs that run each corpus operator with its standard settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding). Jobs that train a model exclude a fixed fold of the documents from
training and flag it as ``held_out``, so that accuracy can be evaluated from the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from tillworks.llm import (
    bpe,
    embedding_dedup,
    language_id,
    language_model,
    minhash,
    mixing,
    quality,
    toxicity,
    url_filter,
)
from tillworks.llm.warc import archive
from tillworks.runtime import new_checkpoint_path
from tillworks.sources import files

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``input_dir``."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def train_toxicity_model(docs: DataFrame, input_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model using the labels of two thirds of the documents."""
    return toxicity.fit(
        docs,
        read_corpus_table(docs.sparkSession, input_dir, "labels").filter(
            ~in_fold(3, 1)
        ),
    )


def plan_standard_mix(docs: DataFrame) -> mixing.Mix:
    """Plan a corpus-sized mix with cyclic source weights of 5, 2, 1 and at most three epochs per source."""
    return mixing.plan_mix(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        share=1.0,
        max_epochs=3,
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it meets the threshold."""
    docs = read_corpus_table(spark, input_dir, "documents")
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return toxicity.score(docs, train_toxicity_model(docs, input_dir)).select(
        "doc_id",
        in_fold(3, 1).alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_hits",
        "evidence",
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's log10 probability under hidden Markov and unigram models trained on 6/7 of the corpus."""
    docs = read_corpus_table(spark, input_dir, "documents")
    model = language_model.fit(docs.filter(~in_fold(7, 2)))
    train_tokens = lit(model.head.tokens).cast("bigint").alias("train_tokens")
    return language_model.score(docs, model).select(
        "doc_id",
        in_fold(7, 2).alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def token_digests(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    docs = read_corpus_table(spark, input_dir, "documents")
    return bpe.encode(
        docs, bpe.Tokenizer.load(VOCABULARY_FILE, tokenizer_dir), with_decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.85 over five-word shingles."""
    return minhash.near_duplicates(
        read_corpus_table(spark, input_dir, "documents"),
        minhash.MinHash(threshold=0.85),
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule or alias."""
    return url_filter.classify_urls(
        read_corpus_table(spark, input_dir, "pages"),
        url_filter.create_rule_table(spark, URL_RULES),
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, along with its source's target."""
    quotas_df = plan_standard_mix(
        read_corpus_table(spark, input_dir, "documents")
    ).quotas()
    return quotas_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on three quarters of the corpus."""
    docs = read_corpus_table(spark, input_dir, "documents")
    predictions_df = language_id.identify_language(
        docs, language_id.fit_profiles(docs.filter(~in_fold(4, 2)))
    )
    return predictions_df.select(
        "doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score"
    )


def archived_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages as WARC files to ``output_dir`` (default: a scratch directory) and read back the record metadata."""
    if output_dir is None:
        output_dir = new_checkpoint_path(spark, "archives")
        files.create_scratch_folder(spark, output_dir)
    archive.write_pages(read_corpus_table(spark, input_dir, "pages"), output_dir)
    records_df = archive.read_pages(spark, output_dir, with_html=False)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and cluster at a cosine similarity threshold of 0.95."""
    return embedding_dedup.near_duplicates(
        read_corpus_table(spark, input_dir, "embeddings"), threshold=0.95
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    docs = read_corpus_table(spark, input_dir, "documents")
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = quality.apply_rules(
        docs, quality.order_cascade(quality.profile_rules(docs)), metric_names
    )
    metrics = {name: col(name) for name in metric_names}
    base_failed = quality.TOO_SHORT.rejects(metrics) | quality.REPETITIVE.rejects(
        metrics
    )
    return evaluated_df.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )

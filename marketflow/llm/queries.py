"""Queries that apply each corpus operator to a folder of Parquet tables, given a Spark session and the folder path.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, crc32, lit, sha2, size

from marketflow.llm import (
    bpe,
    embedding_dedup,
    jaccard_join,
    line_dedup,
    mixing,
    pii,
    quality,
    top_k,
    toxicity,
    warc,
)
from marketflow.llm.classifiers import Weights
from marketflow.llm.columns import unused_column_name
from marketflow.session import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
MIX_CONFIG = {"weights": (3, 1, 2), "budget": 1.5, "max_epochs": 2}
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.3, 0.5

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.marketflow.pseudonym.secret"
_DEMO_KEY = "a published key, for trial runs only"

_UNKNOWN_FETCH_TIME = "1970-01-01T00:00:00Z"


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def archive_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, normalize them into ``<output>/indexed``, and summarize the records read back.

    ``output`` must be an unused path. It defaults to a new folder under the shared scratch directory.
    """
    output = output or new_scratch_path(spark)
    records = warc.build_page_records(
        read_corpus_table(spark, folder, "pages"), _UNKNOWN_FETCH_TIME
    )
    warc.normalise_archives(
        warc.write_archives(records, f"{output}/streams"),
        indexed_path := f"{output}/indexed",
    )
    return warc.describe_pages(
        warc.read_records(warc.read_index(spark, indexed_path), indexed_path)
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize the PII in every document, using the key configured in ``PSEUDONYM_KEY_SETTING``."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, _DEMO_KEY)
    if key == _DEMO_KEY:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    pseudonymized = pii.pseudonymize(
        read_corpus_table(spark, folder, "documents"), key.encode()
    )
    return pseudonymized.select(
        "doc_id", "text", size("pii_spans").alias("n_replaced"), "pii_spans"
    )


def with_token_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode each text, adding ``token_ids``, ``n_tokens``, and a SHA-256 of the ids and of decoded text."""
    decoded_col = unused_column_name(docs)
    digests = {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256),
        "decoded_sha256": sha2(decoded_col, 256),
    }
    return (
        bpe.round_trip(docs, bpe.Vocabulary.load(TOKENIZER_FILE), decoded=decoded_col)
        .withColumns(digests)
        .drop(decoded_col)
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoded = with_token_digests(read_corpus_table(spark, folder, "documents"))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's source target and sampled word count under ``MIX_CONFIG``."""
    docs = read_corpus_table(spark, folder, "documents").select(
        "doc_id", "source", "text"
    )
    return mixing.plan_mix(docs, **MIX_CONFIG).documents.drop("row_key")


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's link count and connected component at Jaccard similarity >= 0.9 on 3-word shingles."""
    components = jaccard_join.find_similar_documents(
        read_corpus_table(spark, folder, "documents"), width=3, percent=90
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines in the corpus, and count the lines removed per document."""
    return line_dedup.dedup_lines(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 other embeddings by inner product for every 20th id, after quantizing to steps of 1/64."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize_vector("embedding", 64).alias("vector")
    )
    return top_k.top_inner_products(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's link count and connected component at cosine similarity >= 0.98 within its label."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_corpus_table(spark, folder, "embeddings"), 0.98, within="label"
    )


def _is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def _read_training_labels(
    spark: SparkSession, folder: str, label_col: str
) -> DataFrame:
    return (
        read_corpus_table(spark, folder, "labels")
        .filter(~_is_held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def fit_quality_model(spark: SparkSession, folder: str) -> Weights:
    """Fit the quality classifier on the training labels, excluding the holdout set."""
    docs = read_corpus_table(spark, folder, "documents")
    return quality.fit_quality(docs, _read_training_labels(spark, folder, "quality"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, predicted label and holdout flag."""
    scored = quality.score_quality(
        read_corpus_table(spark, folder, "documents"), fit_quality_model(spark, folder)
    )
    return _select_predictions(scored, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic, predicted label and holdout flag."""
    docs = read_corpus_table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, _read_training_labels(spark, folder, "toxic"))
    return _select_predictions(toxicity.score_toxicity(docs, model), TOXICITY_THRESHOLD)

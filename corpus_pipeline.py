"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve their input columns, regardless of column names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from marketflow.llm import jaccard_join, line_dedup, mixing, quality, queries
from marketflow.llm.columns import WORD_PATTERN, unused_column_name
from marketflow.session import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels. Null text is scored as empty text."""
    return quality.filter_by_quality_score(
        docs, queries.fit_quality_model(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute ``n_chars`` for modified documents.

    Documents that lose all their words are dropped. Null texts, empty texts and exact duplicate rows are kept.
    """
    removed_col = unused_column_name(docs)
    is_modified = col(removed_col) > 0
    deduped = line_dedup.dedup_lines(docs, removed=removed_col).filter(
        ~is_modified | col("text").rlike(WORD_PATTERN)
    )
    return deduped.withColumn(
        "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
    ).drop(removed_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per cluster (5-word shingles, Jaccard >= 0.8). All texts without words are kept."""
    return jaccard_join.drop_near_duplicates(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and order whole documents according to the mix plan. Texts without words are dropped."""
    return mixing.apply_mix(docs, mixing.plan_mix(docs, **queries.MIX_CONFIG))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and digests of the token ids and the decoded text."""
    return queries.with_token_digests(docs)


STAGES = [
    ("quality_filter", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to ``<output>/<stage>`` as Parquet.

    ``output`` must be an unused path. It defaults to a new directory under the shared scratch directory.
    """
    output = output or new_scratch_path(spark)
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs

"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
`labels` and `benchmark` tables. All but the last stage preserve their input columns, including any
extra ones. Every stage drops rows with a null id and deduplicates by id. The first stage filters
out null and blank texts; the other stages pass them through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from patronage.llm import pii
from patronage.llm.corpus import deduplicate_by_id, read_corpus_table, stored
from patronage.llm.decontamination import find_passages
from patronage.llm.near_duplicates import near_duplicate_groups
from patronage.llm.packing import plan_sequences
from patronage.llm.queries import read_quality_targets
from patronage.llm.resampling import resample
from patronage.llm.tokens import count_tokens, read_vocabulary


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents selected by importance resampling."""
    sampled_df = resample(docs, read_quality_targets(spark, sf_dir)).filter("kept")
    return _filter_by_doc_ids(docs, sampled_df, "semi")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles."""
    return _filter_by_doc_ids(docs, near_duplicate_groups(docs).filter("kept"), "semi")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    passages_df = find_passages(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return _filter_by_doc_ids(docs, passages_df, "anti")


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]` and recompute `n_chars` if present."""
    docs = deduplicate_by_id(docs)
    redacted_df = pii.redact(docs, pii.fit_span_classifier(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into training sequences, returning one row per document chunk."""
    return plan_sequences(count_tokens(docs, read_vocabulary()))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_redaction", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Each result is written under `spark.checkpoint.dir`."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _filter_by_doc_ids(docs: DataFrame, filter_df: DataFrame, how: str) -> DataFrame:
    deduped_df = deduplicate_by_id(docs).alias("docs")
    ids_df = filter_df.select("doc_id").alias("chosen")
    return deduped_df.join(ids_df, col("docs.doc_id") == col("chosen.doc_id"), how)

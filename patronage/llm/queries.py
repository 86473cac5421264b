"""Queries that run each operator on a data folder's full `documents` table and summarize it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from patronage.functions.once import evaluate_once
from patronage.llm import pii, sharding
from patronage.llm.corpus import doc_id, read_corpus_table
from patronage.llm.decontamination import flag_contaminated
from patronage.llm.languages import fit_language_model, identify_languages
from patronage.llm.licenses import scan_licenses
from patronage.llm.near_duplicates import SimilaritySettings, near_duplicate_groups
from patronage.llm.packing import plan_sequences
from patronage.llm.pii_labelers import PII_KINDS
from patronage.llm.repeats import remove_repeats
from patronage.llm.resampling import resample
from patronage.llm.tokens import count_tokens, read_vocabulary
from patronage.sources.scratch import allocate_scratch_folder

NUM_SHARDS = 24


def read_quality_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, setting `target` for high-quality documents not labelled as toxic."""
    is_target = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", is_target.alias("target")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, base phrase positions and highest completeness score."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    base_matches = F.filter("matches", lambda match: match["base"])
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.completeness"), lit(0.0)).alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 80% of their four-word shingles and pick one to keep per group."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir), SimilaritySettings(shingle_words=4)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain passages from the `benchmark` table and report the matches."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_corpus_table(spark, data_dir), benchmark)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = (crc32(doc_id().cast("string").cast("binary")) % 4).eqNullSafe(2)
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        "spans",
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose which documents to keep by similarity to the high-quality examples in `labels`."""
    return resample(
        read_corpus_table(spark, data_dir), read_quality_targets(spark, data_dir)
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Plan how each document's tokens are packed into training sequences of 512 to 8192 tokens."""
    docs = read_corpus_table(spark, data_dir)
    return plan_sequences(count_tokens(docs, read_vocabulary(vocabulary)))


def shard_layout(
    spark: SparkSession, data_dir: str, map_folder: str | None = None
) -> DataFrame:
    """Assign each document to a position (`slot`) in one of 24 shards of nearly equal byte size.

    The slot map is saved in `map_folder` (a new scratch folder by default). Later calls with the
    same folder update it.
    """
    docs = read_corpus_table(spark, data_dir)
    slot_map = sharding.balance_shards(
        docs, map_folder or allocate_scratch_folder(spark, "slots"), NUM_SHARDS
    )
    return sharding.shard_manifest(docs, slot_map).select(
        "doc_id",
        "size",
        col("checksum").alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with per-kind counts and a digest of the base spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    docs = read_corpus_table(spark, data_dir)
    detections = pii.find_personal_data(docs, pii.fit_span_classifier(docs))
    return detections.withColumn("spans", evaluate_once(col("spans"))).select(
        "doc_id",
        *[
            count_spans(kind.name).alias(f"n_{kind.name}")
            for kind in PII_KINDS
            if kind.base
        ],
        sha2(format_spans(F.filter("spans", lambda span: span["base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics from removing all repeated 200-byte substrings."""
    return remove_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )

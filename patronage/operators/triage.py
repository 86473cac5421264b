"""Classify each export record as loaded, corrupt or malformed, without rejecting whole files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit, when

from patronage.functions.exact import total
from patronage.operators.landing import parse_records, corrupt_record_reason
from patronage.operators.staging import stage_tolerant
from patronage.schema import LINE_COLUMNS, money_type

LOADED = "loaded"
CORRUPT = "broken"
MALFORMED = "malformed"


def classify_records(records: DataFrame) -> DataFrame:
    """Parse each data record and add its `outcome`, plus the raw text and a `reason` if invalid.

    This is stateless and needs no shuffle, so it works for both batch and streaming input.
    """
    is_corrupt = col("is_broken")
    is_malformed = col("reject_reason").isNotNull()
    return stage_tolerant(parse_records(records)).select(
        "file_id",
        "record_no",
        *LINE_COLUMNS,
        when(is_corrupt | is_malformed, col("record_text")).alias("record_text"),
        when(is_corrupt, corrupt_record_reason())
        .otherwise(concat(lit("malformed "), "reject_reason"))
        .alias("reason"),
        when(is_corrupt, CORRUPT)
        .when(is_malformed, MALFORMED)
        .otherwise(LOADED)
        .alias("outcome"),
    )


def get_valid_lines(classified_df: DataFrame) -> DataFrame:
    """Return valid records as typed lines, with their file ID and record number."""
    return classified_df.filter(col("outcome") == LOADED).select(
        "file_id", "record_no", *LINE_COLUMNS
    )


def get_quarantined_records(classified_df: DataFrame) -> DataFrame:
    """Return invalid records with their file ID, record number, raw text, outcome and reason."""
    return classified_df.filter(col("outcome") != LOADED).select(
        "file_id", "record_no", "record_text", "outcome", "reason"
    )


def build_file_audit(
    records: DataFrame, loaded: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Summarize record outcomes per file, including header-only files."""
    headers = records.filter(col("record_no") == 1).select("file_id")
    valid_df = loaded.select("file_id", "sales", lit(LOADED).alias("outcome"))
    invalid_df = quarantined.select(
        "file_id", "outcome", col("record_no").alias("bad_record")
    )
    outcome = col("outcome")
    return (
        headers.unionByName(valid_df, allowMissingColumns=True)
        .unionByName(invalid_df, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            count(outcome).alias("data_records"),
            count_if(outcome == LOADED).alias("loaded_records"),
            count_if(outcome == CORRUPT).alias("broken_records"),
            count_if(outcome == MALFORMED).alias("malformed_records"),
            total("sales", money_type(20)).alias("loaded_sales"),
            F.min("bad_record").alias("first_bad_record"),
        )
    )

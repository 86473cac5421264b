"""Parse the records of CSV export files into order lines with raw string columns.

Each record has a `file_id`, `record_no` and `record_text`. Record 1 is the file's header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, is_valid_utf8, min_by, when

from patronage.functions.csv_fields import has_field_count, split_fields
from patronage.functions.once import evaluate_once
from patronage.schema import LANDING_TYPES

CORRUPT_RECORD_REASON = f"not {len(LANDING_TYPES)} well-formed fields"
INVALID_ENCODING_REASON = "not valid UTF-8"


def drop_headers(records: DataFrame) -> DataFrame:
    """Drop the first record of each file, regardless of its content."""
    return records.filter(col("record_no") != 1)


def corrupt_record_reason() -> Column:
    """Return the rejection reason for a `record_text` already known to be corrupt."""
    return when(is_valid_utf8("record_text"), CORRUPT_RECORD_REASON).otherwise(
        INVALID_ENCODING_REASON
    )


def parse_records(records: DataFrame, separator: str = ",") -> DataFrame:
    """Parse data records, mapping their fields to the landing schema by position.

    Corrupt records are flagged with `is_broken`, and all their parsed fields are null.
    """
    fields = when(
        _is_well_formed(separator), split_fields(col("record_text"), separator)
    )
    return _with_fields(drop_headers(records), fields)


def find_rejected_files(records: DataFrame, separator: str = ",") -> DataFrame:
    """Return one row per file with corrupt records, including the first one's number and reason.

    A header is corrupt only if it is invalid UTF-8, which indicates a different file encoding.
    """
    is_valid_header = (col("record_no") == 1) & is_valid_utf8("record_text")
    corrupt_records = records.filter(~is_valid_header & ~_is_well_formed(separator))
    return corrupt_records.groupBy("file_id").agg(
        count("*").alias("broken_records"),
        F.min("record_no").alias("first_broken_record"),
        min_by(corrupt_record_reason(), "record_no").alias("reason"),
    )


def build_landing_table(
    records: DataFrame, rejected_files: DataFrame, separator: str = ","
) -> DataFrame:
    """Build the all-string landing table, excluding `rejected_files`. Each file is one load."""
    accepted = drop_headers(records).join(rejected_files, "file_id", "left_anti")
    parsed = _with_fields(accepted, split_fields(col("record_text"), separator))
    return parsed.select(col("file_id").alias("load_id"), *LANDING_TYPES)


def _with_fields(records: DataFrame, fields: Column) -> DataFrame:
    return records.withColumn("_fields", evaluate_once(fields)).selectExpr(
        *records.columns,
        "_fields IS NULL AS is_broken",
        *[
            f"get(_fields, {index}) AS {name}"
            for index, name in enumerate(LANDING_TYPES)
        ],
    )


def _is_well_formed(separator: str) -> Column:
    text = col("record_text")
    return is_valid_utf8(text) & has_field_count(text, len(LANDING_TYPES), separator)

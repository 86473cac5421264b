"""Schema definitions for order lines and the source tables that contain them."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def money_type(precision: int) -> DecimalType:
    """Return a decimal type with the given precision and a scale of 2."""
    return DecimalType(precision, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


# Order line columns, in the same order as in the export files.
LINE_TYPES: dict[str, DataType] = {
    "row_id": LongType(),
    "order_id": StringType(),
    "order_date": DateType(),
    "ship_date": DateType(),
    "ship_mode": StringType(),
    "customer_id": StringType(),
    "customer_name": StringType(),
    "segment": StringType(),
    "country": StringType(),
    "city": StringType(),
    "state": StringType(),
    "postal_code": StringType(),
    "region": StringType(),
    "product_id": StringType(),
    "category": StringType(),
    "sub_category": StringType(),
    "product_name": StringType(),
    "sales": money_type(10),
    "quantity": IntegerType(),
    "discount": DecimalType(4, 2),
    "profit": money_type(10),
}
LINE_COLUMNS = list(LINE_TYPES)
TYPED_COLUMNS = [name for name, dtype in LINE_TYPES.items() if dtype != StringType()]
LANDING_TYPES: dict[str, DataType] = dict.fromkeys(LINE_COLUMNS, StringType())

MEAN_DAYS_TYPE = DecimalType(11, 1)

SOURCE_SCHEMAS = {
    "order_lines": _build_schema(**LINE_TYPES),
    "export_records": _build_schema(
        file_id=LongType(), record_no=LongType(), record_text=StringType()
    ),
    "landed_lines": _build_schema(load_id=LongType(), **LANDING_TYPES),
    "line_feed": _build_schema(
        message_id=LongType(), sent_at=TimestampNTZType(), **LINE_TYPES
    ),
    "line_corrections": _build_schema(
        correction_id=LongType(),
        corrected_at=TimestampNTZType(),
        withdrawn=BooleanType(),
        **LINE_TYPES,
    ),
    "feed_corrections": _build_schema(
        correction_id=LongType(),
        corrected_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
        withdrawn=BooleanType(),
        **LINE_TYPES,
    ),
}

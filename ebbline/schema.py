"""Input table schemas and feature names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ebbline.errors import SchemaError

ACTIVITY_VALUES_SCHEMA = StructType(
    [
        StructField("customer_key", LongType()),
        StructField("transaction_date", DateType()),
        StructField("registration_date", DateType()),
        StructField("date_of_birth", IntegerType()),
        StructField("gender", StringType()),
        StructField("acquisition_channel_id", StringType()),
        StructField("segment", StringType()),
        StructField("bet_nb", LongType()),
        StructField("bet_amount", DoubleType()),
        StructField("deposit_nb", LongType()),
        StructField("net_revenue", DoubleType()),
    ]
)

ACTIVITY_SCHEMA = StructType(
    [StructField("row_id", LongType()), *ACTIVITY_VALUES_SCHEMA]
)

ACTIVITY_FEED_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("delivered_at", TimestampType()),
        *ACTIVITY_SCHEMA,
    ]
)

FILE_LINES_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

SCORE_LOG_SCHEMA = StructType(
    [
        StructField("score_id", LongType()),
        StructField("customer_key", LongType()),
        StructField("model", StringType()),
        StructField("scored_at", TimestampType()),
        StructField("score", DoubleType()),
        StructField("outcome", BooleanType()),
    ]
)

CATEGORICAL_FEATURES = ("gender", "acquisition_channel_id", "segment")

NUMERIC_FEATURES = (
    "age",
    "transaction_count",
    "last_bet_nb",
    "median_bet_amount",
    "total_deposit_nb",
    "median_deposit_nb",
    "tenure_days",
    "mean_deposit_nb",
    "mean_gap_last3",
    "mean_gap_all",
    "deposit_nb_var",
    "bet_amount_var",
    "bet_nb_var",
    "net_revenue_var",
)


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns, raising ``SchemaError`` if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return df.select(*schema.names)

"""Declared schemas of the input tables and of the report table."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


FEED_SCHEMA = columns(
    user_id=LongType(),
    post_id=LongType(),
    action=StringType(),
    time=TimestampType(),
    source=StringType(),
    exp_group=IntegerType(),
    os=StringType(),
    gender=IntegerType(),
    age=IntegerType(),
    loaded_at=TimestampType(),
)
MESSAGES_SCHEMA = columns(
    user_id=LongType(),
    receiver_id=LongType(),
    time=TimestampType(),
    os=StringType(),
    gender=IntegerType(),
    age=IntegerType(),
    loaded_at=TimestampType(),
)
EXPORTS_SCHEMA = columns(
    export_id=LongType(),
    log_name=StringType(),
    exported_at=TimestampType(),
    body=StringType(),
)
REPORT_SCHEMA = columns(
    event_date=DateType(),
    dimension=StringType(),
    dimension_value=StringType(),
    views=LongType(),
    likes=LongType(),
    messages_received=LongType(),
    messages_sent=LongType(),
    users_received=LongType(),
    users_sent=LongType(),
)
EXPERIMENTS_SCHEMA = columns(
    experiment_id=LongType(),
    title=StringType(),
    start_date=DateType(),
    end_date=DateType(),
    test_group=IntegerType(),
    control_group=IntegerType(),
)
CAMPAIGNS_SCHEMA = columns(
    campaign_id=LongType(),
    title=StringType(),
    baseline_start=DateType(),
    start_date=DateType(),
    end_date=DateType(),
    followup_end=DateType(),
)

# Export lines have the same columns as their log, except for the warehouse load timestamp.
FEED_LINE_SCHEMA = StructType(
    [field for field in FEED_SCHEMA if field.name != "loaded_at"]
)
MESSAGE_LINE_SCHEMA = StructType(
    [field for field in MESSAGES_SCHEMA if field.name != "loaded_at"]
)

INPUT_SCHEMAS = {
    "feed_actions": FEED_SCHEMA,
    "message_actions": MESSAGES_SCHEMA,
    "log_exports": EXPORTS_SCHEMA,
    "stored_report": REPORT_SCHEMA,
    "experiments": EXPERIMENTS_SCHEMA,
    "campaigns": CAMPAIGNS_SCHEMA,
}

"""Outbox table of messages and chart data, queued for delivery by a chat sender."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, DateType, DoubleType, StringType, TimestampType

from feedgauge.functions.calendar import utc_date
from feedgauge.sources.schemas import columns
from feedgauge.sources.tables import PartitionedTable

CHART_POINT_SCHEMA = columns(
    ts=TimestampType(), value=DoubleType(), low=DoubleType(), up=DoubleType()
)
OUTBOX_SCHEMA = columns(
    kind=StringType(),
    metric=StringType(),
    segment=StringType(),
    ts=TimestampType(),
    message=StringType(),
    chart=ArrayType(CHART_POINT_SCHEMA),
    event_date=DateType(),
)
OUTBOX_KEY = ("kind", "metric", "segment", "ts")


def build_outbox_entries(
    df: DataFrame, kind: str, ts: Column, *fields: str
) -> DataFrame:
    """Build outbox entries with the given `kind` and `ts`, copying `fields` from `df`. Unset columns are null."""
    entries = df.select(
        lit(kind).alias("kind"),
        ts.alias("ts"),
        utc_date(ts).alias("event_date"),
        *fields
    )
    return entries.to(OUTBOX_SCHEMA)


class Outbox:
    """Stores one entry per (kind, metric, segment, ts) key, so job retries do not send duplicates."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = PartitionedTable(
            spark, path, OUTBOX_SCHEMA, ("event_date", "kind")
        )

    def read(self) -> DataFrame:
        """Read all entries."""
        return self._table.read()

    def add(self, new_entries: DataFrame) -> None:
        """Enqueue the entries whose keys are not already in the outbox."""
        self._table.append_new(new_entries, OUTBOX_KEY)

    def upsert(self, new_entries: DataFrame) -> None:
        """Enqueue the entries, replacing existing ones with the same keys."""
        self._table.upsert(new_entries, OUTBOX_KEY)

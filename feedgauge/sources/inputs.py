"""Readers for the input tables.

A location is either a directory containing each table as a `<name>.parquet` file or directory, or
`catalog:<database>` for tables in the session catalog. Logs partitioned by `event_date` (the UTC date of `time`)
keep that column, which lets jobs prune partitions.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct
from pyspark.sql.types import StructField, StructType

from feedgauge.sources import files
from feedgauge.sources.schemas import INPUT_SCHEMAS

CATALOG_PREFIX = "catalog:"
_SENTINEL_VALUES = {
    "int": "-2147483647",
    "bigint": "-9223372036854775807",
    "string": "'\U0010ffff'",
    "date": "DATE '9999-12-31'",
    "timestamp": "TIMESTAMP '9999-12-31 00:00:00Z'",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def table_path(location: str, name: str) -> str:
    """Return the Parquet path of table `name` under `location`."""
    return f"{location.rstrip('/')}/{name}.parquet"


def _catalog_name(location: str, name: str) -> str | None:
    return (
        f"{location.removeprefix(CATALOG_PREFIX)}.{name}"
        if location.startswith(CATALOG_PREFIX)
        else None
    )


def read_as_stored(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table with its stored schema rather than the declared one."""
    catalog_table = _catalog_name(location, name)
    return (
        spark.table(catalog_table)
        if catalog_table
        else spark.read.parquet(table_path(location, name))
    )


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if catalog_table := _catalog_name(location, name):
        check_schema(spark, location, name)
        return spark.table(catalog_table)
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(location, name))


def read_feed(spark: SparkSession, location: str) -> DataFrame:
    """Read the feed log, which has one row per view, like or other action."""
    return read_table(spark, location, "feed_actions")


def read_messages(spark: SparkSession, location: str) -> DataFrame:
    """Read the message log, which has one row per message with the sender's attributes."""
    return read_table(spark, location, "message_actions")


def stream_table(
    spark: SparkSession, location: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if catalog_table := _catalog_name(location, name):
        check_schema(spark, location, name)
        return reader.table(catalog_table)
    path = table_path(location, name)
    if not files.is_directory(spark, path):
        # The file source accepts a directory or a glob pattern, but not the path of a single file.
        path = table_path(location, f"{{{name}}}")
    return reader.schema(INPUT_SCHEMAS[name]).parquet(path)


def _check_columns(df: DataFrame, name: str, source: str) -> None:
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in INPUT_SCHEMAS[name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{source}: {'; '.join(mismatches)}")


def _find_suspect_files(
    spark: SparkSession, path: str, schema: StructType
) -> Iterator[str]:
    """Find files that may lack a column by filtering on sentinel defaults. Parquet statistics prune the valid files."""
    defaults = {
        field.name: _SENTINEL_VALUES[field.dataType.simpleString()] for field in schema
    }
    fields = [
        StructField(f.name, f.dataType, metadata={"EXISTS_DEFAULT": defaults[f.name]})
        for f in schema
    ]
    df = spark.read.schema(StructType(fields)).parquet(path)
    path_dfs = [
        df.filter(f"`{name}` = {value}").select("_metadata.file_path")
        for name, value in defaults.items()
    ]
    return (
        unquote(row.file_path)
        for row in reduce(DataFrame.union, path_dfs).distinct().collect()
    )


def check_schema(spark: SparkSession, location: str, name: str) -> None:
    """Raise `SchemaError` if any file in the table is missing a declared column or stores it with the wrong type.

    Executors read all Parquet footers; the driver only checks the files they flag.
    """
    if catalog_table := _catalog_name(location, name):
        _check_columns(spark.table(catalog_table), name, catalog_table)
        return
    path = table_path(location, name)
    try:
        _check_columns(spark.read.parquet(path, mergeSchema=True), name, path)
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaError(
            f"{path}: its files hold a column under different types"
        ) from error
    if files.is_directory(spark, path):
        for file_path in _find_suspect_files(spark, path, INPUT_SCHEMAS[name]):
            _check_columns(
                spark.read.option("basePath", path).parquet(file_path), name, file_path
            )


def read_tsv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read unquoted TSV files with a header row. Types are inferred if `schema` is omitted."""
    reader = spark.read.options(
        sep="\t",
        header=True,
        quote="",
        nullValue="\\N",
        timeZone="UTC",
        mode="FAILFAST",
    )
    return reader.csv(
        path, schema=schema, inferSchema=schema is None, enforceSchema=False
    )


def parameter_table(
    spark: SparkSession, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Build a DataFrame of literals from job parameters, such as periods or group pairs."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return spark.tvf.inline(array(*structs))

"""Parse TSV exports, each a single text body with its own header, into typed rows.

Column order and count vary between exports, so each line is parsed using its own export's header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_position,
    bit_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    replace,
    sequence,
    size,
    split,
    when,
)
from pyspark.sql.types import LongType, StructType

from feedgauge.functions.calendar import utc_date
from feedgauge.functions.text import (
    is_decimal,
    parse_as_type,
    parse_date,
    parse_integer,
    parse_timestamp,
    text_or_null,
)

LINE_END_PATTERN = r"\r?\n"
LINES_PER_CHUNK = 1_000
REQUIRED_COLUMNS = ("user_id", "time")
UNREADABLE_REASON = "unreadable export"
# Bit flags for the inferable types, narrowest first. A column that matches none falls back to string.
TYPE_BITS = {"bigint": 1, "double": 2, "date": 4, "timestamp": 8}


def _with_header(exports: DataFrame) -> DataFrame:
    exports_with_header = exports.withColumn(
        "header", get(split("body", LINE_END_PATTERN, 2), 0)
    )
    return exports_with_header.withColumn("names", split("header", "\t"))


def _split_body_lines() -> Column:
    return split(replace("body", lit("\r\n"), lit("\n")), "\n")


def _explode_lines(exports_with_header: DataFrame, lines: Column) -> DataFrame:
    """Explode `lines` into rows and split each into `fields`, dropping empty lines and repeated headers after line 1.

    Validating a line costs far more than shuffling it, so lines are first repartitioned in chunks to spread a large
    export across tasks.
    """
    chunks = (
        exports_with_header.withColumn("_lines", lines)
        .withColumn(
            "_start", explode(sequence(lit(1), size("_lines"), lit(LINES_PER_CHUNK)))
        )
        .withColumn("_lines", F.slice("_lines", "_start", LINES_PER_CHUNK))
        .drop("body")
        .repartition("export_id", "_start")
    )
    return (
        chunks.select("*", posexplode("_lines").alias("_place", "line"))
        .withColumns(
            {"line_no": col("_start") + col("_place"), "fields": split("line", "\t")}
        )
        .filter("line_no = 1 OR line NOT IN ('', header)")
    )


def parse_exports(exports: DataFrame, schema: StructType) -> DataFrame:
    """Validate exports against `schema`, returning one row per line with `export_id`, `line_no` and the typed columns.

    Line 1 represents the export itself. `reason` gives a line's validation error or, on line 1, marks the whole export
    as unreadable; `text` then holds the raw line or the whole body. Both are null for valid lines.
    """
    positions = {
        name: array_position("names", name).cast("int") - 1 for name in schema.names
    }
    has_required_columns = size(
        array_intersect("names", lit(list(REQUIRED_COLUMNS)))
    ).eqNullSafe(len(REQUIRED_COLUMNS))
    exports_with_header = _with_header(exports).select(
        "export_id",
        utc_date("exported_at").alias("export_date"),
        "body",
        "header",
        has_required_columns.alias("readable"),
        size("names").alias("width"),
        *[position.alias(f"{name}_position") for name, position in positions.items()],
    )
    lines = _explode_lines(
        exports_with_header,
        when(col("readable"), _split_body_lines()).otherwise(array("body")),
    )
    raw_values = lines.withColumns(
        {
            f"{name}_text": text_or_null(get("fields", f"{name}_position"))
            for name in positions
        }
    )
    typed_values = raw_values.withColumns(
        {
            field.name: parse_as_type(col(f"{field.name}_text"), field.dataType)
            for field in schema
        }
    )

    reason = (
        when(~col("readable"), UNREADABLE_REASON)
        .when(col("line_no") == 1, None)
        .when(size("fields") != col("width"), "wrong number of fields")
    )
    for name in REQUIRED_COLUMNS:
        reason = reason.when(col(f"{name}_text").isNull(), f"no {name}")
    for name in schema.names:
        reason = reason.when(
            col(f"{name}_text").isNotNull() & col(name).isNull(), f"bad {name}"
        )
    validated = typed_values.withColumn("reason", reason)
    rejected_text = when(col("reason").isNotNull(), col("line"))
    return validated.select(
        "export_id",
        "export_date",
        "line_no",
        *schema.names,
        "reason",
        rejected_text.alias("text"),
    )


def _is_valid_line() -> Column:
    return (col("line_no") > 1) & col("reason").isNull()


def good_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid typed rows from `parse_exports`, with `event_date` added."""
    return (
        parsed.filter(_is_valid_line())
        .drop("export_date", "reason", "text")
        .withColumn("event_date", utc_date("time"))
    )


def get_quarantined_lines(parsed: DataFrame) -> DataFrame:
    """The bad lines and unreadable exports of `parse_exports`."""
    return parsed.dropna(subset="reason").select(
        "export_id", "export_date", "line_no", "reason", "text"
    )


def summarize_exports(parsed: DataFrame) -> DataFrame:
    """Return each export's `readable` flag and its `good_lines` and `bad_lines` counts."""
    return parsed.groupBy("export_id").agg(
        (~bool_or(col("reason").eqNullSafe(UNREADABLE_REASON))).alias("readable"),
        count_if(_is_valid_line()).alias("good_lines"),
        count(when(col("line_no") > 1, col("reason"))).alias("bad_lines"),
    )


def _compatible_type_mask(text: Column) -> Column:
    return (
        when(
            parse_integer(text, LongType()).isNotNull(),
            TYPE_BITS["bigint"] | TYPE_BITS["double"],
        )
        .when(is_decimal(text), TYPE_BITS["double"])
        .when(parse_timestamp(text).isNotNull(), TYPE_BITS["timestamp"])
        .when(parse_date(text).isNotNull(), TYPE_BITS["date"] | TYPE_BITS["timestamp"])
        .when(text.isNotNull(), 0)
    )


def infer_types(exports: DataFrame) -> DataFrame:
    """Infer the narrowest compatible type for each column of each export, and count its non-null and null values.

    Exports without `user_id` in the header are skipped, as are lines whose field count differs from the header's.
    """
    exports_with_header = _with_header(exports).filter(
        array_contains("names", "user_id")
    )
    lines = _explode_lines(
        exports_with_header.select("export_id", "body", "header", "names"),
        _split_body_lines(),
    )
    fields = lines.filter(size("fields") == size("names")).select(
        "export_id", "names", "line_no", posexplode("fields").alias("place", "field")
    )
    is_data_line = col("line_no") > 1
    values = fields.withColumn("text", when(is_data_line, text_or_null(col("field"))))
    stats = values.groupBy(
        "export_id", "place", get("names", "place").alias("column_name")
    ).agg(
        bit_and(_compatible_type_mask(col("text"))).alias("types"),
        count("text").alias("n_values"),
        count_if(is_data_line & col("text").isNull()).alias("n_nulls"),
    )
    compatible_types = [
        when(col("types").bitwiseAND(bit) > 0, name) for name, bit in TYPE_BITS.items()
    ]
    return stats.select(
        "export_id",
        (col("place") + 1).alias("column_no"),
        "column_name",
        coalesce(*compatible_types, lit("string")).alias("inferred_type"),
        "n_values",
        "n_nulls",
    )

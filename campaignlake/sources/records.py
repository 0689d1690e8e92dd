"""Parse JSON or CSV lines into typed records without failing on malformed input."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from campaignlake.feeds import Feed
from campaignlake.functions.dates import parse_date, parse_timestamp
from campaignlake.schemas import DATE, DOUBLE, TEXT, TIMESTAMP, build_schema

JSON_OBJECT_TYPE = MapType(TEXT, TEXT)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Randomized so that it cannot collide with a key in the input.
_SENTINEL_KEY = f"_{uuid.uuid4().hex[:16]}"
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'


def parse_lines(
    lines: DataFrame, feed: Feed, keep_text: Column | bool = False
) -> DataFrame:
    """Parse ``line`` into the feed's registered fields and add a ``reason`` column.

    ``reason`` is null for a well-formed line, 'layout' if the line is not exactly one JSON object or
    complete CSV row, and 'type' if a value does not match its field's type. The raw text is kept
    only for malformed lines and for rows where ``keep_text`` is true.
    """
    parsers = {"json": _with_json_fields, "csv": _with_csv_fields}
    if feed.file_format not in parsers:
        raise ValueError(
            f"file format {feed.file_format!r} is not one of {sorted(parsers)}"
        )
    raw_df, has_valid_layout = parsers[feed.file_format](lines, feed)
    typed_df = raw_df.withColumns(
        {
            field.name: _try_cast_field(raw_df["_raw"][field.name], field)
            for field in feed.schema
        }
    )
    is_malformed = F.col("_raw").isNull()
    for field in feed.schema:
        if field.dataType != TEXT:
            is_malformed |= (
                F.col("_raw")[field.name].isNotNull() & F.col(field.name).isNull()
            )
    if feed.file_format == "json":
        is_malformed |= _has_nested_value(feed)
    reason = F.when(is_malformed, F.when(has_valid_layout, "type").otherwise("layout"))
    retained_text = F.when(F.col("reason").isNotNull() | keep_text, F.col("line"))
    return (
        typed_df.withColumn("reason", reason)
        .withColumn("line", retained_text)
        .drop("_raw")
    )


def is_record(feed: Feed) -> Column:
    """Return a predicate on numbered lines that excludes blank lines and the CSV header."""
    is_not_blank = ~F.trim("line").eqNullSafe("")
    return (
        is_not_blank & (F.col("line_no") != 1)
        if feed.file_format == "csv"
        else is_not_blank
    )


def with_json_object(
    lines: DataFrame, output_column: str, schema: DataType
) -> DataFrame:
    """Parse ``line`` into ``output_column``, which is null unless the line is one JSON object matching ``schema``."""
    # A generator is evaluated once per row; a plain column would be parsed again in every filter that uses it.
    parsed_df = lines.withColumn(
        output_column, F.explode(F.array(_parse_with_envelope(schema)))
    )
    return parsed_df.withColumn(
        output_column, _extract_single_object(F.col(output_column))
    )


def _parse_with_envelope(schema: DataType) -> Column:
    """Parse ``line`` in an envelope to detect trailing content, since Spark stops after the first JSON value.

    The line goes in an array, followed by a sentinel. The random key stops input from spoofing either one.
    """
    envelope_json = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), "line", F.lit(f',{{"{_SENTINEL_KEY}":""}}]}}')
    )
    element_type = (
        build_schema(schema, **{_SENTINEL_KEY: TEXT})
        if isinstance(schema, StructType)
        else schema
    )
    return F.from_json(
        envelope_json,
        build_schema(**{_SENTINEL_KEY: ArrayType(element_type)}, corrupt=TEXT),
        _STRICT_JSON_OPTIONS,
    )


def _extract_single_object(envelope: Column) -> Column:
    objects = envelope[_SENTINEL_KEY]
    return F.when(
        envelope["corrupt"].isNull() & F.get(objects, 1)[_SENTINEL_KEY].isNotNull(),
        F.get(objects, 0),
    )


def _has_nested_value(feed: Feed) -> Column:
    """Check whether a registered field holds an object or array, which Spark would read into a string as raw JSON.

    Only lines with a second opening bracket or brace are parsed again for this check.
    """
    values = F.from_json(
        "line", build_schema(**dict.fromkeys(feed.fields, VariantType()))
    )
    may_be_nested = F.col("line").contains("[") | F.substr("line", F.lit(2)).contains(
        "{"
    )
    return F.when(
        may_be_nested, F.schema_of_variant(F.to_variant_object(values)).like("%<%<%")
    )


def _with_json_fields(lines: DataFrame, feed: Feed) -> tuple[DataFrame, Column]:
    # Read dates and timestamps as strings, because Spark's JSON parser would accept a bare number or year as valid.
    field_types = {
        field.name: TEXT if field.dataType in (DATE, TIMESTAMP) else field.dataType
        for field in feed.schema
    }
    return (
        with_json_object(lines, "_raw", build_schema(**field_types)),
        _extract_single_object(_parse_with_envelope(JSON_OBJECT_TYPE)).isNotNull(),
    )


def _with_csv_fields(lines: DataFrame, feed: Feed) -> tuple[DataFrame, Column]:
    has_valid_layout = F.col("line").rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(feed.fields) - 1}}}\z"
    )
    raw_schema = build_schema(**dict.fromkeys(feed.fields, TEXT)).simpleString()
    fields = F.when(has_valid_layout, F.from_csv("line", raw_schema, {"escape": '"'}))
    return lines.withColumn("_raw", F.explode(F.array(fields))), has_valid_layout


def _try_cast_field(raw_value: Column, field: StructField) -> Column:
    """Cast a value to its registered type, returning null if it is invalid."""
    if field.dataType == DATE:
        return parse_date(raw_value)
    if field.dataType == TIMESTAMP:
        return parse_timestamp(raw_value)
    value = raw_value.try_cast(field.dataType)
    return (
        F.when(F.abs(value) < float("inf"), value)
        if field.dataType == DOUBLE
        else value
    )

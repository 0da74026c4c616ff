"""Parse CSV and JSON Lines files, stored one per row in the landing table, into the flower schema.

Spark's built-in readers accept padded numbers, quotes and ``NaN``, and cannot report why a line was
rejected. Lines are therefore split and validated with column expressions, without shuffling the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_position,
    coalesce,
    col,
    count,
    explode,
    flatten,
    get,
    left,
    length,
    lit,
    nullif,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
)

from petalake.functions.binding import evaluate_once, let
from petalake.functions.numbers import DECIMAL_NUMBER, is_decimal_number
from petalake.functions.strict_json import (
    ANY_JSON,
    is_object,
    json_number,
    json_string,
    parse_object,
)
from petalake.schemas import (
    MEASURE_TO_FEATURE,
    FEATURES,
    FLOWER,
    FLOWER_COLUMNS,
    LABEL,
    MEASURES,
    build_schema,
)

HEADER = ",".join(FLOWER.names)

# Rejection reasons for a whole file or a single line.
EMPTY_FILE = "empty_file"
BAD_HEADER = "bad_header"
FIELD_COUNT = "field_count"
NOT_A_NUMBER = "not_a_number"
NOT_AN_OBJECT = "not_an_object"

_VALID_CSV_LINE_PATTERN = rf"\A(?:(?:{DECIMAL_NUMBER})?,){{{len(MEASURES)}}}[^,]*\z"
_JSON_SCHEMA = build_schema(**dict.fromkeys((*FLOWER_COLUMNS, *FEATURES), ANY_JSON))


def filter_by_format(files: DataFrame, file_format: str) -> DataFrame:
    """Return the landing files with the given format."""
    return files.where(col("file_format") == file_format)


def _lines() -> Column:
    # Splitting on a single character is much faster than splitting on a regex.
    return split(replace("content", lit("\r\n"), lit("\n")), "\n")


def _data_lines() -> Column:
    return let(_lines(), lambda lines: F.slice(lines, 2, size(lines)))


def _header_line() -> Column:
    first_line = substring_index("content", "\n", 1)
    ends_with_crlf = first_line.endswith("\r") & col("content").contains("\n")
    return when(ends_with_crlf, left(first_line, length(first_line) - 1)).otherwise(
        first_line
    )


def has_exact_header() -> Column:
    """Return whether a CSV file's header matches the expected one exactly. Never null."""
    return _header_line().eqNullSafe(HEADER)


def refused(files: DataFrame) -> DataFrame:
    """Return the CSV files rejected entirely because of a missing or mismatched header."""
    return files.where(~has_exact_header())


def _select_with_lineage(lines: DataFrame, columns: list[Column]) -> DataFrame:
    return lines.select(
        "file_id",
        *columns,
        col("arrived_at").alias("ingestion_timestamp"),
        "source",
        "batch_id",
    )


def _count_rejected_lines(lines: DataFrame, reason: Column) -> DataFrame:
    rejects = lines.withColumn("reason", reason).where(col("reason").isNotNull())
    return rejects.groupBy("file_id", "path", "reason", "line").agg(
        count("*").alias("occurrences")
    )


def csv_rows(files: DataFrame) -> DataFrame:
    """Parse the well-formed lines of CSV files with the expected header into bronze rows. Empty fields become null."""
    valid_files = filter_by_format(files, "csv").where(has_exact_header())
    lines = valid_files.withColumn("line", explode(_data_lines())).where(
        col("line").rlike(_VALID_CSV_LINE_PATTERN)
    )
    columns = [
        nullif(get("fields", index), lit("")).try_cast(field.dataType).alias(field.name)
        for index, field in enumerate(FLOWER)
    ]
    return _select_with_lineage(lines.withColumn("fields", split("line", ",")), columns)


def csv_refusals(files: DataFrame) -> DataFrame:
    """Return the rejected CSV files and non-empty lines, with the reason and number of ``occurrences``."""
    is_empty = coalesce("content", lit("")) == ""
    line = col("line")
    file_reason = col("file_reason")
    csv_files = filter_by_format(files, "csv").withColumn(
        "file_reason",
        when(is_empty, EMPTY_FILE).when(_header_line() != HEADER, BAD_HEADER),
    )
    candidates = when(file_reason.isNull(), _data_lines()).otherwise(
        array(when(~is_empty, _header_line()))
    )
    parse_error = when(size(split(line, ",")) == len(FLOWER), NOT_A_NUMBER).otherwise(
        FIELD_COUNT
    )
    line_reason = when((line != "") & ~line.rlike(_VALID_CSV_LINE_PATTERN), parse_error)
    return _count_rejected_lines(
        csv_files.withColumn("line", explode(candidates)),
        coalesce(file_reason, line_reason),
    )


def csv_schema_report(files: DataFrame) -> DataFrame:
    """Compare each CSV file's columns with the expected schema and list the measures with non-numeric values."""
    header = col("header")
    expected = lit(list(FLOWER_COLUMNS))
    measures = lit(list(MEASURES))

    def find_non_numeric(fields: Column) -> Column:
        def is_non_numeric(measure: Column) -> Column:
            value = get(fields, array_position(header, measure) - 1)
            return (value != "") & ~is_decimal_number(value)

        return when(
            size(fields) == size(header), F.filter(measures, is_non_numeric)
        ).otherwise(array())

    # When the header matches, a single regex validates nearly all lines without splitting them.
    lines_to_check = F.filter(
        _data_lines(),
        lambda line: ~(col("exact_columns") & line.rlike(_VALID_CSV_LINE_PATTERN)),
    )
    non_numeric = flatten(
        transform(lines_to_check, lambda line: let(split(line, ","), find_non_numeric))
    )
    names = when(_header_line() != "", split(_header_line(), ",")).otherwise(array())
    csv_files = (
        filter_by_format(files, "csv")
        .withColumn("header", names)
        .withColumn("exact_columns", header == expected)
    )
    return csv_files.select(
        "file_id",
        "exact_columns",
        (size(array_except(expected, header)) == 0).alias("has_required"),
        array_except(expected, header).alias("missing_columns"),
        F.filter(header, lambda name: ~name.isin(*FLOWER_COLUMNS)).alias(
            "extra_columns"
        ),
        array_intersect(measures, coalesce(non_numeric, array())).alias(
            "non_numeric_columns"
        ),
    )


def _json_lines(files: DataFrame) -> DataFrame:
    return (
        filter_by_format(files, "json")
        .withColumn("line", explode(_lines()))
        .where(col("line") != "")
    )


def json_rows(files: DataFrame) -> DataFrame:
    """Parse each JSON object line into a bronze row. A type mismatch nulls only the affected field."""
    record = col("object")
    measures = [
        coalesce(json_number(record[measure]), json_number(record[feature])).alias(
            measure
        )
        for measure, feature in MEASURE_TO_FEATURE.items()
    ]
    parsed = _json_lines(files).withColumn(
        "object", evaluate_once(parse_object(col("line"), _JSON_SCHEMA))
    )
    return _select_with_lineage(
        parsed.where(record.isNotNull()),
        [*measures, json_string(record[LABEL]).alias(LABEL)],
    )


def json_refusals(files: DataFrame) -> DataFrame:
    """Return the non-empty lines of JSON files that are not valid JSON objects."""
    return _count_rejected_lines(
        _json_lines(files), when(~is_object(col("line")), NOT_AN_OBJECT)
    )

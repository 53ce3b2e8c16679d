"""Parsing trip CSV files held as one row per line.

Lines are split into fields with a regular expression evaluated by Spark
(no Python per row): a field is either a quoted run, in which a doubled quote
stands for one quote and an unclosed quote runs to the end of the line, or
any text up to the next comma.  Each file's header line is parsed the same
way and joined back to its data lines by file name; the header side has one
row per file and is broadcast only after its size is checked.  Columns are
matched by header name, so files with reordered or extra columns load
correctly, and lines that cannot be read are quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokestat.functions.missing import null_if_missing
from spokestat.schemas import COORDINATE_COLUMNS, TRIP_COLUMNS
from spokestat.sources.per_file import replace_per_file

# One field and its leading comma: a quoted field (closing quote optional at
# the end of the line, text after it kept) or unquoted text.  The line is
# prefixed with a comma, so every field match is non-empty.
FIELD_REGEX = r',("(?:[^"]|"")*(?:"[^,]*|$)|[^,]*)'
QUOTED_REGEX = r'^"((?:[^"]|"")*)"?(.*)$'


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, QUOTED_REGEX, 1)
    rest = F.regexp_extract(field, QUOTED_REGEX, 2)
    return F.when(field.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)) \
            .otherwise(field)


def split_csv_line(line: Column) -> Column:
    """Array of the line's fields, quotes removed."""
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_REGEX), 1)
    return F.transform(raw_fields, _unquote)


def _clean_line(df: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    text = F.when(F.col("line_number") == 1, F.regexp_replace(text, "^﻿", "")).otherwise(text)
    return df.withColumn("text", text)


def _parsed_lines(lines: DataFrame) -> DataFrame:
    """Data lines with fields, field count, and their file's header mapping."""
    cleaned = _clean_line(lines.select("file_name", "line_number", "line"))
    headers = (cleaned.where(F.col("line_number") == 1)
                      .select("file_name", split_csv_line(F.col("text")).alias("header")))
    positions = [F.array_position(F.col("header"), F.lit(c)).alias(f"_pos_{c}") for c in TRIP_COLUMNS]
    headers = headers.select("file_name", F.size("header").alias("header_fields"), *positions)
    data = (cleaned.where((F.col("line_number") > 1) & (F.col("text") != ""))
                   .withColumn("fields", split_csv_line(F.col("text"))))
    return data.join(headers, "file_name", "inner")


def _header_complete() -> Column:
    cond = F.lit(True)
    for c in TRIP_COLUMNS:
        cond = cond & (F.col(f"_pos_{c}") > 0)
    return cond


def _field_value(c: str) -> Column:
    value = null_if_missing(F.get(F.col("fields"), F.col(f"_pos_{c}").cast("int") - 1))
    if c in COORDINATE_COLUMNS:
        return F.try_cast(value, "double") if hasattr(F, "try_cast") else value.try_cast("double")
    return value


def csv_scan(lines: DataFrame) -> DataFrame:
    """Trip rows of every accepted data line, mapped by header name."""
    p = _parsed_lines(lines)
    ok = p.where(_header_complete() & (F.size("fields") == F.col("header_fields")))
    return ok.select("file_name", "line_number", *[_field_value(c).alias(c) for c in TRIP_COLUMNS])


def csv_line_rejects(lines: DataFrame) -> DataFrame:
    """Non-blank data lines that csv_scan does not return, with the reason."""
    p = _parsed_lines(lines)
    reason = (F.when(~_header_complete(), F.lit("header"))
               .when(F.size("fields") != F.col("header_fields"), F.lit("field_count")))
    return (p.withColumn("reason", reason).where(F.col("reason").isNotNull())
             .select("file_name", "line_number", "reason",
                     F.size("fields").cast("int").alias("fields"), F.col("text").alias("line")))


def load_csv_lines(lines: DataFrame, accepted_path: str, rejects_path: str) -> None:
    """Write the parsed trip rows, and quarantine unreadable lines with their reason.

    Both outputs are keyed by file name and replace those of the files loaded, so
    reloading a corrected file leaves none of its earlier rows and rejects.
    """
    for df, path in ((csv_scan(lines), accepted_path), (csv_line_rejects(lines), rejects_path)):
        replace_per_file(df, lines, path, "file_name", "parquet")

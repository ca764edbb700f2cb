"""Strict parsing of the text feeds. Fields are not trimmed or unquoted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK = "ok"
READING_FIELDS = ("id", "ts", "vc")

# Spark casts ignore surrounding whitespace, so validate the number format before casting.
_INTEGER_PATTERN = "[+-]?[0-9]+"
_READING_PATTERN = rf"\A[^,]*,{_INTEGER_PATTERN},{_INTEGER_PATTERN}(,|\z)"


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an optional sign followed by ASCII digits. Return null for malformed or out-of-range input."""
    return F.when(text.rlike(rf"\A{_INTEGER_PATTERN}\z"), text.try_cast(data_type))


def field(line: Column, position: int) -> Column:
    """Return the comma-separated field at the 1-based ``position``, or the last field if the line has fewer."""
    return F.substring_index(F.substring_index(line, ",", position), ",", -1)


def parse_valid_numbers(
    df: DataFrame, output_col: str = "num", input_col: str = "line"
) -> DataFrame:
    """Replace the text column with its parsed 32-bit integer, dropping rows that fail to parse."""
    return (
        df.withColumn(output_col, parse_integer(F.col(input_col)))
        .filter(F.col(output_col).isNotNull())
        .drop(input_col)
    )


def parse_valid_readings(df: DataFrame, input_col: str = "line") -> DataFrame:
    """Replace an ``id,ts,vc`` text column with typed columns, dropping malformed lines.

    Returns the rows that :func:`classify_readings` marks ``ok``, using a single regex match per line.
    """
    line = F.col(input_col)
    parsed_cols = {
        "id": field(line, 1),
        "ts": field(line, 2).try_cast("bigint"),
        "vc": field(line, 3).try_cast("int"),
    }
    in_range = F.col("ts").isNotNull() & F.col("vc").isNotNull()
    return (
        df.filter(line.rlike(_READING_PATTERN))
        .withColumns(parsed_cols)
        .filter(in_range)
        .drop(input_col)
    )


def classify_readings(
    df: DataFrame, input_col: str = "line", *, strict: bool = False
) -> DataFrame:
    """Parse each ``id,ts,vc`` line into ``status``, ``id``, ``ts`` and ``vc`` columns, ignoring extra fields.

    The status is the first match among ``too_few_fields``, ``bad_ts``, ``bad_vc`` and ``ok``. The parsed
    columns are null unless the status is ``ok``. With ``strict``, a malformed line fails the job instead.
    """
    line = F.col(input_col)
    parsed_cols = {
        "id": field(line, 1),
        "ts": parse_integer(field(line, 2), "bigint"),
        "vc": parse_integer(field(line, 3)),
    }
    parse_error = (
        F.when(F.substring_index(line, ",", 2).eqNullSafe(line), "too_few_fields")
        .when(parsed_cols["ts"].isNull(), "bad_ts")
        .when(parsed_cols["vc"].isNull(), "bad_vc")
    )
    if strict:
        parse_error = F.when(
            parse_error.isNotNull(), F.raise_error(F.concat_ws(": ", parse_error, line))
        )
    return df.withColumn("status", F.coalesce(parse_error, F.lit(OK))).withColumns(
        {
            name: F.when(F.col("status") == OK, value)
            for name, value in parsed_cols.items()
        }
    )

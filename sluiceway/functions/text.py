"""Word splitting and text decoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def words_sql(column: str) -> str:
    """Return a SQL expression that splits a text column into an array of words.

    Lines are split on every ASCII space. Trailing empty tokens are dropped, while leading and interior ones
    are kept as empty words. An empty line therefore has one word, and a line of only spaces has none.
    """
    quoted_col = f"`{column}`"
    return f"if({quoted_col} <> '' AND rtrim({quoted_col}) = '', array(), split(rtrim({quoted_col}), ' '))"


def explode_words(df: DataFrame, input_col: str = "line") -> DataFrame:
    """Explode a text column into one row per ``word`` with its 0-based position ``pos``, dropping the input column."""
    return df.select(
        "*", F.posexplode(F.expr(words_sql(input_col))).alias("pos", "word")
    ).drop(input_col)


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD instead of failing."""
    return F.make_valid_utf8(data.cast("string"))

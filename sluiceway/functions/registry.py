"""User-defined functions for Spark SQL queries.

The scalar and table functions are SQL UDFs, so Catalyst inlines them and no Python worker is started.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.aggregates import register_aggregate
from sluiceway.functions.text import words_sql


def register_text_hash(spark: SparkSession, name: str = "text_hash") -> None:
    """Register ``name(text)``, a base-31 polynomial hash of the UTF-16 code units with 32-bit wraparound."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION `{name}`(text STRING) RETURNS INT
        RETURN aggregate(
            split(text, ''),
            0L,
            (so_far, letter) -> 4294967295 & if(
                ascii(letter) < 65536,
                so_far * 31 + ascii(letter),
                -- A character beyond U+FFFF is a high and a low surrogate.
                (so_far * 31 + 55296 + (ascii(letter) - 65536) div 1024) * 31 + 56320 + ascii(letter) % 1024
            ),
            unsigned -> CAST(shiftright(shiftleft(unsigned, 32), 32) AS INT)
        )
        """)


def register_word_splitter(spark: SparkSession, name: str = "split_words") -> None:
    """Register the table function ``name(line)``, which emits each word with its position and UTF-16 length.

    Also registers ``name_outer(line)``, which emits a row of nulls for a line with no words. Prefer it to
    ``LEFT JOIN LATERAL``, which Spark 4.1 plans as a self-join on the text when given ``ON TRUE`` and incorrectly
    converts to an inner join otherwise.
    """
    for suffix in ("", "_outer"):
        spark.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION `{name}{suffix}`(line STRING)
            RETURNS TABLE (pos INT, word STRING, word_length INT)
            RETURN SELECT pos, word, shiftright(octet_length(encode(word, 'UTF-16BE')), 1)
                   FROM posexplode{suffix}({words_sql("line")}) AS words(pos, word)
            """)


def register_weighted_average(
    spark: SparkSession, name: str = "weighted_average"
) -> None:
    """Register the aggregate ``name(value, weight)``, a weighted average of integers using exact sums.

    Rows with a null argument are ignored, and a total weight of zero yields null. With ``aggregates.run_sql``,
    it runs in the JVM, aggregates map-side and supports streaming. Plain ``spark.sql`` uses an Arrow UDF that
    loads each whole group into memory, which is only suitable for small groups.
    """
    weight_sql = "CAST(if({0} IS NULL, NULL, {1}) AS DECIMAL(19, 0))"
    register_aggregate(
        spark,
        name,
        f"try_divide(double(sum({{0}} * {weight_sql})), double(sum({weight_sql})))",
    )

    def average(values: pa.Array, weights: pa.Array) -> float | None:
        values, weights = (
            column.cast(pa.decimal256(19)) for column in (values, weights)
        )
        total_weight = pc.sum(weights.filter(values.is_valid())).as_py()
        return (
            float(pc.sum(pc.multiply(values, weights)).as_py()) / float(total_weight)
            if total_weight
            else None
        )

    spark.udf.register(name, F.arrow_udf(average, "double"))

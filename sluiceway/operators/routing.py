"""Stateless routing and unions of tables or streams. None of these operations shuffle."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(
    df: DataFrame,
    routes: Mapping[str, Column],
    otherwise: str,
    output_col: str = "route",
) -> DataFrame:
    """Label each row with the first route whose condition it matches.

    Writing the result partitioned by the label produces all outputs in one pass.
    """
    labels = [F.when(condition, label) for label, condition in routes.items()]
    return df.withColumn(output_col, F.coalesce(*labels, F.lit(otherwise)))


def branch(
    df: DataFrame, branches: Mapping[str, Column], output_col: str = "branch"
) -> DataFrame:
    """Return a labelled copy of each row for every branch it matches. Unmatched rows are dropped."""
    labels = F.array(
        *[F.when(condition, label) for label, condition in branches.items()]
    )
    return df.withColumn(output_col, F.explode(labels)).filter(
        F.col(output_col).isNotNull()
    )


def explode_first_match(
    df: DataFrame, cases: Sequence[tuple[Column, Sequence[Column]]], output_col: str
) -> DataFrame:
    """Explode the values of each row's first matching case, indexed by ``pos``. Null values are kept."""
    values = F.coalesce(
        *[F.when(condition, F.array(*columns)) for condition, columns in cases]
    )
    # Repeat the conditions as a filter to enable predicate pushdown.
    matches_any_case = reduce(operator.or_, [condition for condition, _ in cases])
    return df.filter(matches_any_case).select(
        "*", F.posexplode(values).alias("pos", output_col)
    )


def union_strict(first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union any number of tables, or of streams, by column name, keeping duplicates.

    The inputs must have the same columns and types, because Spark would silently widen mismatched types.
    """
    for other_df in other_dfs:
        if dict(other_df.dtypes) != dict(first_df.dtypes):
            raise TypeError(
                f"cannot merge {other_df.schema.simpleString()} into {first_df.schema.simpleString()}"
            )
    return reduce(lambda acc, df: acc.unionByName(df), other_dfs, first_df)


def union_with_source(
    inputs: Mapping[str, DataFrame], source_col: str = "origin"
) -> DataFrame:
    """Union the inputs like :func:`union_strict`, prepending a column that names each row's source."""
    return union_strict(
        *[
            df.select(F.lit(label).alias(source_col), "*")
            for label, df in inputs.items()
        ]
    )

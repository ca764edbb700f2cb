"""Register and call user-defined aggregates: scalar (one value per group) and table (any number of rows)."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    AnalyzeArgument,
    AnalyzeResult,
    OrderingColumn,
    PartitioningColumn,
)
from pyspark.sql.types import StructType

_AGGREGATE_TEMPLATES_SETTING = "spark.sluiceway.aggregates"
# Match quoted text and comments as single tokens so their contents are never parsed as function calls.
_TOKEN = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/|(?P<function>[\w.]*)\s*\(|[\w.]+|.""",
    re.DOTALL,
)


def register_aggregate(spark: SparkSession, name: str, template: str) -> None:
    """Register a SQL template over built-in aggregates, with ``{0}``, ``{1}``, etc. as argument placeholders.

    Spark SQL UDFs cannot aggregate, and Python UDAFs require whole groups and are unsupported on streams.
    :func:`run_sql` instead inlines the template at each call site, which allows map-side aggregation and keeps
    only partial results as state.
    """
    spark.conf.set(
        _AGGREGATE_TEMPLATES_SETTING,
        json.dumps({**_get_aggregate_templates(spark), name.lower(): template}),
    )


def run_sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run a batch or streaming query with ``spark.sql``, expanding calls to the session's registered aggregates."""
    return spark.sql(_expand_calls(text, _get_aggregate_templates(spark)), **tables)


def call_aggregate(spark: SparkSession, name: str, *columns: str) -> Column:
    """Return a registered aggregate as a column expression for use in ``agg``."""
    return F.expr(
        _get_aggregate_templates(spark)[name.lower()].format(
            *map(_quote_identifier, columns)
        )
    )


def _get_aggregate_templates(spark: SparkSession) -> dict[str, str]:
    return json.loads(spark.conf.get(_AGGREGATE_TEMPLATES_SETTING, "{}"))


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _expand_calls(query: str, templates: Mapping[str, str]) -> str:
    # One frame per open parenthesis: (function name, opening token, arguments parsed so far).
    stack = [("", "", [""])]
    for token in _TOKEN.finditer(query):
        if token["function"] is not None:
            stack.append((token["function"].lower(), token[0], [""]))
        elif token[0] == ",":
            stack[-1][2].append("")
        elif token[0] == ")" and len(stack) > 1:
            name, open_token, arguments = stack.pop()
            if name in templates:
                stack[-1][2][
                    -1
                ] += f"({templates[name].format(*(f'({argument})' for argument in arguments))})"
            else:
                stack[-1][2][-1] += f"{open_token}{','.join(arguments)})"
        else:
            stack[-1][2][-1] += token[0]
    return "".join(
        open_token + ",".join(arguments) for _, open_token, arguments in stack
    )


@dataclass(frozen=True)
class TableAggregate:
    """A single-column aggregate that emits any number of rows per group.

    Attributes:
        start: Creates the initial state for a group.
        add: Takes the state, a value and its count, and returns the updated state. Called once per distinct value,
            in ascending order with nulls first.
        finish: Converts the final state to output rows.
        schema: DDL schema of the output rows.
    """

    start: Callable[[], Any]
    add: Callable[[Any, Any, int], Any]
    finish: Callable[[Any], Iterable[tuple]]
    schema: str


def register_table_aggregate(
    spark: SparkSession, name: str, aggregate: TableAggregate
) -> None:
    """Register the UDTF ``name(TABLE(SELECT keys, value, count(*) FROM ... GROUP BY keys, value))``.

    The UDTF returns the grouping keys, if any, followed by the aggregate's columns. Pre-aggregating counts keeps most
    of the work map-side in the JVM: even for a hot key, only distinct values are streamed through Python.
    """
    outputs = StructType.fromDDL(aggregate.schema).fields

    class TableAggregateUDTF:
        def __init__(self) -> None:
            self.keys, self.state = None, aggregate.start()

        @staticmethod
        def analyze(counts: AnalyzeArgument) -> AnalyzeResult:
            *key_fields, value_field, _ = counts.dataType.fields
            return AnalyzeResult(
                StructType([*key_fields, *outputs]),
                withSinglePartition=not key_fields,
                partitionBy=[
                    PartitioningColumn(_quote_identifier(key.name))
                    for key in key_fields
                ],
                orderBy=[OrderingColumn(_quote_identifier(value_field.name))],
            )

        def eval(self, row: Row) -> None:
            *self.keys, value, count = row
            self.state = aggregate.add(self.state, value, count)

        def terminate(self) -> Iterator[tuple]:
            if self.keys is not None:
                yield from ((*self.keys, *row) for row in aggregate.finish(self.state))

    spark.udtf.register(name, F.udtf(TableAggregateUDTF))


def call_table_aggregate(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    value_col: str,
    outputs: Sequence[str] = (),
) -> DataFrame:
    """Apply a registered table aggregate per group, or globally if ``keys`` is empty.

    If given, ``outputs`` renames the aggregate's output columns.
    """
    counts_df = df.groupBy(*keys, value_col).agg(F.count("*"))
    result_df = df.sparkSession.sql(
        f"SELECT * FROM {_quote_identifier(name)}(TABLE({{counts}}))", counts=counts_df
    )
    return result_df.toDF(*keys, *outputs) if outputs else result_df

"""Shared SQL fragments for the jobs' DuckDB reference queries."""

from __future__ import annotations


def parse_integer_sql(text_expr: str, sql_type: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({text_expr}, '[+-]?[0-9]+') THEN TRY_CAST({text_expr} AS {sql_type}) END"


def floor_sql(time_expr: str, step: int) -> str:
    return f"({time_expr} - (({time_expr} % {step}) + {step}) % {step})"


def parse_numbers_sql(table: str) -> str:
    return f"(SELECT seq, arrival_time, {parse_integer_sql('line')} AS num FROM {table} WHERE num IS NOT NULL)"


def parse_fields_sql(table: str) -> str:
    return f"""(
        SELECT *, split_part(line, ',', 1) AS id,
               {parse_integer_sql("split_part(line, ',', 2)", "BIGINT")} AS ts,
               {parse_integer_sql("split_part(line, ',', 3)")} AS vc
        FROM {table}
    )"""


def parse_readings_sql(table: str) -> str:
    return f"(SELECT * FROM {parse_fields_sql(table)} WHERE ts IS NOT NULL AND vc IS NOT NULL)"


def with_progress_sql(table: str) -> str:
    """Return a subquery that adds ``progress``, the maximum ``ts`` over all preceding rows in ``seq`` order."""
    return f"(SELECT *, max(ts) OVER (ORDER BY seq {PRECEDING_ROWS_FRAME}) AS progress FROM {table})"


def tumbling_sql(table: str, time_expr: str = "ts", size: int = 10) -> str:
    start = floor_sql(time_expr, size)
    return f"(SELECT *, {start} AS window_start, {start} + {size} AS window_end FROM {table})"


def sliding_sql(
    table: str, time_expr: str = "ts", size: int = 10, slide: int = 5
) -> str:
    start = f"{floor_sql(time_expr, slide)} - back"
    offsets = f"range(0, {size}, {slide}) AS steps(back)"
    return f"(SELECT *, {start} AS window_start, {start} + {size} AS window_end FROM {table}, {offsets})"


def contents_sql(order: str) -> str:
    return f"string_agg(ts || ':' || vc, ',' ORDER BY {order})"


PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
SENSOR_RUNNING_WINDOW = "(PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)"
ARRIVAL_MS = f"({floor_sql('epoch_us(arrival_time)', 1000)} // 1000)"
COUNT_AND_SUM = "count(*) AS n, sum(vc)::BIGINT AS vc_sum"

PARSED_LINES = parse_readings_sql("sensor_lines")
NUMBERS = parse_numbers_sql("number_lines")
READINGS_WITH_ID = "(SELECT * FROM readings WHERE id IS NOT NULL)"
READINGS_WITH_TS = "(SELECT * FROM readings WHERE ts IS NOT NULL)"
COMPLETE_READINGS = "(SELECT * FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL)"
READINGS_WITH_ID_AND_VC = (
    "(SELECT * FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL)"
)

"""Deduplicates runs of lines across a corpus using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum hash in each window of lines as a fingerprint.
Two texts that share a full window select the same fingerprint, so no shared run of that length is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.frames import (
    DOC_KEY,
    ROW,
    GROUP_SIZE,
    document_key,
    salted_join,
    bind_once,
    pack_columns,
    unpack_columns,
)
from sluiceway.storage import materialize

_WHITESPACE_CHARS = " \t\r"


def remove_repeated_lines(
    documents: DataFrame,
    min_lines: int = 3,
    *,
    short_repeats: bool = False,
    join_runs: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Removes every run of at least ``min_lines`` lines that also starts at an earlier position in the corpus.

    Positions are ordered by id (nulls first), then by line number. Lines are trimmed and compared by 64-bit hash.
    Blank lines neither count towards a run nor end it, and are removed when they fall inside a repeated window.
    A single-line window never contains any; with ``join_runs``, all blank lines between two removed lines are
    removed as well.

    Winnowing does not detect repeats shorter than a window. With ``short_repeats``, the remaining lines are also
    deduplicated individually, keeping the first occurrence, and an extra ``copied_runs`` column records the ranges
    removed by winnowing.

    Returns every row with its deduplicated text, ``removed_lines``, and ``removed_runs``: the 0-based ``first`` and
    ``last`` line of each maximal removed range. Null and empty texts are unchanged. Rows with the same id and text
    count as one document and get the same result; other rows that share an id are ordered by a hash of their text.
    """
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    doc_key = document_key(id_column, text_column)
    line_hashes = materialize(
        documents.select(
            doc_key.alias(DOC_KEY), _hash_lines(F.col(text_column)).alias("lines")
        )
    )
    fingerprints = materialize(
        line_hashes.select(DOC_KEY, F.inline(_window_minima(F.col("lines"), min_lines)))
    )

    repeated_windows = _find_repeated_windows(
        _find_repeated_fingerprints(fingerprints), min_lines
    )
    repeated_lines = repeated_windows.select(
        DOC_KEY,
        F.explode(F.sequence("first", "last")).alias("line"),
        F.lit(True).alias("in_run"),
    )
    if short_repeats:
        repeated_lines = materialize(repeated_lines)
        repeated_lines = repeated_lines.unionByName(
            _find_repeated_lines(line_hashes, repeated_lines).withColumn(
                "in_run", F.lit(False)
            )
        )
    deletions = repeated_lines.groupBy(DOC_KEY).agg(
        F.sort_array(F.collect_set("line")).alias("deleted"),
        F.sort_array(F.collect_set(F.when(F.col("in_run"), F.col("line")))).alias(
            "copied"
        ),
    )

    empty_array = F.array().cast("array<int>")
    text = F.col(ROW)[text_column]
    deleted_line_numbers = F.coalesce("deleted", empty_array)
    joined = pack_columns(documents, doc=doc_key).join(deletions, DOC_KEY, "left")
    if join_runs:
        joined = joined.withColumn(
            "deleted", _fill_blank_line_gaps(text, F.col("deleted"))
        )
    output_columns = {
        text_column: F.when(F.col("deleted").isNull(), text).otherwise(
            _remove_lines(text, F.col("deleted"))
        ),
        "removed_lines": F.size(deleted_line_numbers).cast("bigint"),
        "removed_runs": _stretches(deleted_line_numbers),
    }
    if short_repeats:
        output_columns["copied_runs"] = _stretches(F.coalesce("copied", empty_array))
    return unpack_columns(joined, output_columns)


def _hash_lines(text: Column) -> Column:
    """Returns the line ``number`` and ``hash`` of each non-blank line."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.xxhash64(F.btrim(line, F.lit(_WHITESPACE_CHARS))).alias("hash"),
        )

    return F.filter(
        F.transform(F.split(text, "\n"), hash_line),
        lambda line: line["hash"] != F.xxhash64(F.lit("")),
    )


def _slice_array(array: Column, first: Column, last: Column) -> Column:
    """Slices an array by inclusive 1-based positions. Spark's ``slice`` would copy the whole array on every call."""
    return F.transform(
        F.sequence(first, last), lambda position: F.element_at(array, position)
    )


def _sliding_windows(array: Column, window_size: int) -> Column:
    """Returns every window of ``window_size`` consecutive elements, or null if the array is too short."""
    starts = F.when(
        F.size(array) >= window_size,
        F.sequence(F.lit(1), F.size(array) - window_size + 1),
    )
    return F.transform(
        starts, lambda start: _slice_array(array, start, start + window_size - 1)
    )


def _window_minima(lines: Column, window_size: int) -> Column:
    """Returns each line with the minimum hash in a window: its hash as ``fingerprint``, its context as ``around``."""

    def min_hash_position(window: Column, start: Column) -> Column:
        return start + F.array_position(
            window["hash"], F.array_min(window["hash"])
        ).cast("int")

    def with_context(position: Column) -> Column:
        context = _slice_array(
            lines,
            F.greatest(position - window_size + 1, F.lit(1)),
            F.least(position + window_size - 1, F.size(lines)),
        )
        return F.struct(
            F.element_at(lines, position)["hash"].alias("fingerprint"),
            context.alias("around"),
        )

    return F.transform(
        F.array_distinct(
            F.transform(_sliding_windows(lines, window_size), min_hash_position)
        ),
        with_context,
    )


def _find_repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Returns the rows whose fingerprint occurs more than once."""
    repeated = (
        fingerprints.groupBy("fingerprint")
        .agg(F.count("*").alias(GROUP_SIZE))
        .filter(F.col(GROUP_SIZE) > 1)
    )
    return salted_join(
        fingerprints, materialize(repeated), ["fingerprint"], [DOC_KEY, "around"]
    )


def _find_repeated_windows(matches: DataFrame, window_size: int) -> DataFrame:
    """Expands each matched fingerprint to its full windows and returns those that also occur earlier.

    Grouping by window hash finds every match without generating pairs. The windows of neighbouring fingerprints
    overlap, so together they cover longer runs from end to end.
    """
    window = F.col("window")
    candidate_windows = matches.select(
        DOC_KEY,
        "fingerprint",
        F.explode(_sliding_windows(F.col("around"), window_size)).alias("window"),
    )
    hashed_windows = materialize(
        candidate_windows.filter(
            F.array_min(window["hash"]) == F.col("fingerprint")
        ).select(
            DOC_KEY,
            F.xxhash64(window["hash"]).alias("run"),
            window[0]["number"].alias("first"),
            window[window_size - 1]["number"].alias("last"),
        )
    )
    return _drop_first_occurrence(hashed_windows)


def _find_repeated_lines(line_hashes: DataFrame, deleted_lines: DataFrame) -> DataFrame:
    """Returns each remaining ``line`` that also occurs earlier. Deleted runs never hold a line's first occurrence."""
    lines = line_hashes.select(DOC_KEY, F.inline("lines")).withColumnRenamed(
        "number", "line"
    )
    remaining_lines = lines.join(
        deleted_lines, [DOC_KEY, "line"], "left_anti"
    ).withColumnsRenamed({"line": "first", "hash": "run"})
    return _drop_first_occurrence(materialize(remaining_lines)).select(
        DOC_KEY, F.col("first").alias("line")
    )


def _drop_first_occurrence(occurrences: DataFrame) -> DataFrame:
    """Returns all but the earliest occurrence of each ``run``. Expects a materialized input."""
    position = F.struct(DOC_KEY, "first")
    run_stats = occurrences.groupBy("run").agg(
        F.min(position).alias("earliest"), F.count("*").alias(GROUP_SIZE)
    )
    repeated_runs = materialize(run_stats.filter(F.col(GROUP_SIZE) > 1))
    return salted_join(occurrences, repeated_runs, ["run"], [DOC_KEY, "first"]).filter(
        position > F.col("earliest")
    )


def _fill_blank_line_gaps(text: Column, line_numbers: Column) -> Column:
    """Fills each gap in a sorted array of line numbers if the gap contains only blank lines."""

    def fill_gaps(lines: Column) -> Column:
        def extend_to_next(line_number: Column, index: Column) -> Column:
            span = F.sequence(
                line_number, F.coalesce(F.get(line_numbers, index + 1) - 1, line_number)
            )
            is_blank_gap = F.forall(
                span,
                lambda n: (n == line_number)
                | (F.btrim(lines[n], F.lit(_WHITESPACE_CHARS)) == ""),
            )
            return F.when(is_blank_gap, span).otherwise(F.array(line_number))

        return F.flatten(F.transform(line_numbers, extend_to_next))

    return F.when(line_numbers.isNotNull(), bind_once(F.split(text, "\n"), fill_gaps))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_numbers, lambda n: lines[n]), "\n")

    return bind_once(F.split(text, "\n"), join_remaining_lines)


def _stretches(line_numbers: Column) -> Column:
    """Collapses sorted line numbers into contiguous ranges with inclusive ``first`` and ``last`` bounds."""
    range_starts = F.filter(
        line_numbers, lambda n, index: ~F.get(line_numbers, index - 1).eqNullSafe(n - 1)
    )
    range_ends = F.filter(
        line_numbers, lambda n, index: ~F.get(line_numbers, index + 1).eqNullSafe(n + 1)
    )
    return F.zip_with(
        range_starts,
        range_ends,
        lambda first, last: F.struct(first.alias("first"), last.alias("last")),
    )

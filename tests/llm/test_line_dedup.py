"""Test winnowing-based line deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter

import pytest

from sluiceway.llm import queries
from sluiceway.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import fields, numbered, make_edge_case_rows, make_texts_df


def reference_line_dedup(rows, width):
    seen_windows, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: -1 if row[0] is None else row[0]
    ):
        lines, removed_line_nos = (text or "").split("\n"), set()
        non_blank_lines = [
            (line_no, line.strip(" \t\r"))
            for line_no, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for start in range(len(non_blank_lines) - width + 1):
            line_nos, window = zip(*non_blank_lines[start : start + width])
            if window in seen_windows:
                removed_line_nos.update(range(line_nos[0], line_nos[-1] + 1))
            seen_windows.add(window)
        deduplicated_text = "\n".join(
            line
            for line_no, line in enumerate(lines)
            if line_no not in removed_line_nos
        )
        results[doc_id, text] = (
            doc_id,
            text and deduplicated_text,
            len(removed_line_nos),
        )
    return Counter(results[row] for row in rows)


@pytest.mark.parametrize("width", [1, 3, 5])
def test_winnowing_matches_brute_force(spark, width):
    rng = random.Random(width)
    fragments = [*"abcdefg", " a\r", "", "\n".join("HEADER")]
    rows = numbered(
        "\n".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(200)
    ) + make_edge_case_rows(rng)
    result_df = remove_repeated_lines(make_texts_df(spark, rows), width)
    assert fields(result_df, "doc_id", "text", "removed_lines") == reference_line_dedup(
        rows, width
    )


def test_extends_run_in_both_directions_when_its_lines_first_occur_elsewhere(spark):
    texts = ["e\nd\nc\nb\na", "a\nb\nc\nd\ne", "x\na\nb\n\nc\nd\ne\ny\nb\nc\nd"]
    rows = (
        remove_repeated_lines(make_texts_df(spark, numbered(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [*texts[:2], "x\ny"]
    assert [row.removed_runs for row in rows] == [[], [], [(1, 6), (8, 10)]]


def test_query_removes_duplicate_runs_of_any_length_including_inner_blank_lines(
    spark, tmp_path
):
    texts = [
        "a\nb\n\nc",
        "b",
        "d\n a\r\ne",
        "a\nb\nf",
        "g\nh\ng",
        "a\nb\n\nc",
        "i\n\nc\n \n\na\n\nj\n\nb",
        "\n",
        None,
    ]
    make_texts_df(spark, numbered(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = queries.line_dedup(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(row.text, row.removed_lines, row.removed_runs) for row in rows] == [
        (texts[0], 0, []),
        ("", 1, [(0, 0)]),
        ("d\ne", 1, [(1, 1)]),
        ("f", 2, [(0, 1)]),
        ("g\nh", 1, [(2, 2)]),
        ("", 4, [(0, 3)]),
        ("i\n\n\nj\n", 5, [(2, 5), (9, 9)]),
        ("\n", 0, []),
        (None, 0, []),
    ]


def test_query_distinguishes_copied_runs_from_individually_repeated_lines(
    spark, tmp_path
):
    texts = ["a\nb\nc\nd", "x\na\nb\n\nc\nd\ny\nb", "d\nc\nb\na", None]
    make_texts_df(spark, numbered(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = queries.line_dedup(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(row.text, row.removed_runs, row.copied_runs) for row in rows] == [
        (texts[0], [], []),
        ("x\ny", [(1, 5), (7, 7)], [(1, 5)]),
        ("", [(0, 3)], []),
        (None, [], []),
    ]


def test_winnowing_with_short_repeats_removes_all_duplicate_lines(spark):
    rng = random.Random(7)
    fragments = [*map(str, range(400)), "\n".join("HEADING"), "p\nq"]
    rows = numbered(
        "\n".join(rng.choices(fragments, [1] * 400 + [40, 40], k=rng.randrange(9)))
        for _ in range(200)
    )
    rows += [rows[5], (None, "p\nq\np"), (300, None)]
    result_df = remove_repeated_lines(make_texts_df(spark, rows), 3, short_repeats=True)
    assert fields(result_df, "doc_id", "text", "removed_lines") == reference_line_dedup(
        rows, 1
    )


def test_removes_duplicated_second_half_of_large_document(spark):
    half = "\n".join(map(str, range(60_000)))
    [row] = remove_repeated_lines(
        make_texts_df(spark, [(0, f"{half}\n{half}")]).repartition(2)
    ).collect()
    assert (row.text, row.removed_runs) == (half, [(60_000, 119_999)])


def test_empty_input_returns_no_rows(spark):
    assert not fields(
        remove_repeated_lines(make_texts_df(spark, [])), "text", "removed_lines"
    )

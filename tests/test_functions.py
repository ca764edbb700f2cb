"""Test parsing, tokenization, registered functions and stateless operators."""

import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import (
    AnalysisException,
    PythonException,
    SparkRuntimeException,
    StreamingQueryException,
)
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.aggregates import run_sql
from sluiceway.functions.parsing import (
    classify_readings,
    parse_valid_numbers,
    parse_valid_readings,
)
from sluiceway.functions.registry import (
    register_text_hash,
    register_weighted_average,
    register_word_splitter,
)
from sluiceway.functions.text import decode_utf8, explode_words
from sluiceway.jobs.routing import sensor_line_ingest
from sluiceway.operators.mapping import PartitionMapper, map_with_lifecycle
from sluiceway.operators.routing import branch, route, union_strict
from sluiceway.operators.sql import register_view
from tests.awkward_tables import INVALID_UTF8_BYTES, MALFORMED_NUMBERS
from tests.support import to_multiset, run_available_now, stream, table

# Synthetic input lines, most of them intentionally malformed.
LINE_PARSE_CASES = {
    "s1,1,2,x": ("ok", "s1", 1, 2),
    ",+01,-0,": ("ok", "", 1, 0),
    " s1,-9223372036854775808,000000000000000000000007": ("ok", " s1", -(2**63), 7),
    "": ("too_few_fields", None, None, None),
    "s1,1": ("too_few_fields", None, None, None),
    ",,": ("bad_ts", None, None, None),
    "s1,9223372036854775808,x": ("bad_ts", None, None, None),
    "s1,1 ,2": ("bad_ts", None, None, None),
    "s1,1,": ("bad_vc", None, None, None),
    "s1,1,2147483648": ("bad_vc", None, None, None),
    "s1,1,2\x85": ("bad_vc", None, None, None),
}


def create_lines_df(spark, lines):
    return table(spark, "line string", [(line,) for line in lines])


def test_classify_readings_assigns_first_matching_status(spark):
    assert {
        row[0]: row[1:]
        for row in classify_readings(create_lines_df(spark, LINE_PARSE_CASES)).collect()
    } == LINE_PARSE_CASES


def test_parse_valid_readings_keeps_only_ok_lines(spark):
    expected = Counter(
        fields[1:] for fields in LINE_PARSE_CASES.values() if fields[0] == "ok"
    )
    assert (
        to_multiset(parse_valid_readings(create_lines_df(spark, LINE_PARSE_CASES)))
        == expected
    )


def test_strict_parsing_fails_only_on_malformed_lines(spark, awkward_dir):
    assert (
        classify_readings(create_lines_df(spark, ["s1,1,2"]), strict=True).first().vc
        == 2
    )
    with pytest.raises(SparkRuntimeException, match="bad_ts: s1,a,2"):
        classify_readings(
            create_lines_df(spark, ["s1,1,2", "s1,a,2"]), strict=True
        ).collect()
    with pytest.raises(StreamingQueryException):
        sensor_line_ingest(spark, awkward_dir, strict=True)


def test_numbers_are_not_trimmed_or_rounded(spark):
    numbers_df = parse_valid_numbers(
        create_lines_df(spark, [*MALFORMED_NUMBERS, "+007", "-2147483648"])
    )
    assert to_multiset(numbers_df) == Counter([(7,), (-(2**31),)])


@pytest.mark.parametrize(
    ("line", "words"),
    [
        ("a  b  ", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("", [""]),
        ("  ", []),
        ("a\tb\t ", ["a\tb\t"]),
    ],
)
def test_only_trailing_empty_words_are_dropped(spark, line, words):
    assert explode_words(create_lines_df(spark, [line])).collect() == list(
        enumerate(words)
    )


def test_malformed_bytes_become_replacement_characters(spark):
    values = [
        b"a" + invalid_bytes + "水".encode() for invalid_bytes in INVALID_UTF8_BYTES
    ]
    decoded_df = table(spark, "data binary", [(value,) for value in values]).select(
        decode_utf8(F.col("data"))
    )
    assert to_multiset(decoded_df) == Counter(
        (value.decode(errors="replace"),) for value in values
    )


def test_text_hash_uses_utf16_code_units_and_wraps_on_overflow(spark):
    def reference_hash(text):
        data = text.encode("utf-16-be")
        code_units = [
            int.from_bytes(data[offset : offset + 2])
            for offset in range(0, len(data), 2)
        ]
        return (
            sum(unit * 31**power for power, unit in enumerate(reversed(code_units)))
            + 2**31
        ) % 2**32 - 2**31

    register_text_hash(spark, "my_hash")
    texts = ["", "s1", "水🌊\x00é", "long" * 50]
    hashes_df = spark.sql(
        "SELECT line, my_hash(line) FROM {lines}",
        lines=create_lines_df(spark, [*texts, None]),
    )
    assert dict(hashes_df.collect()) == {
        None: None,
        **{text: reference_hash(text) for text in texts},
    }
    assert reference_hash("s1") == 3614


def test_outer_word_splitter_keeps_lines_without_words(spark):
    register_word_splitter(spark, "pieces")
    lines_df = create_lines_df(spark, ["🌊 ab", " "])
    expected_words = [("🌊 ab", 0, "🌊", 2), ("🌊 ab", 1, "ab", 2)]
    assert to_multiset(
        spark.sql("SELECT * FROM {lines}, LATERAL pieces(line)", lines=lines_df)
    ) == Counter(expected_words)
    outer_df = spark.sql(
        "SELECT * FROM {lines}, LATERAL pieces_outer(line)", lines=lines_df
    )
    assert to_multiset(outer_df) == Counter([*expected_words, (" ", None, None, None)])


@pytest.mark.parametrize("sql", [SparkSession.sql, run_sql])
def test_weighted_average_is_exact_via_spark_sql_and_run_sql(spark, sql):
    max_int = 2**31 - 1
    rows = [
        ("a", 80, 3),
        ("a", 90, 4),
        ("a", 95, 4),
        ("a", None, 9),
        ("zero", 1, 2),
        ("zero", 5, -2),
    ]
    scores_df = table(
        spark,
        "crew string, score int, weight int",
        rows + [(None, max_int, max_int)] * 5,
    )
    register_weighted_average(spark, "my_average")
    result_df = sql(
        spark,
        "SELECT crew, my_average(score, weight) FROM {scores} GROUP BY crew",
        scores=scores_df,
    )
    assert dict(result_df.collect()) == {"a": 980 / 11, "zero": None, None: max_int}


def test_route_uses_first_match_and_branch_uses_all_matches(spark):
    numbers_df = table(spark, "n int", [(1,), (2,), (6,), (None,)])
    conditions = {"two": F.col("n") % 2 == 0, "three": F.col("n") % 3 == 0}
    assert to_multiset(route(numbers_df, conditions, "rest")) == Counter(
        [(1, "rest"), (2, "two"), (6, "two"), (None, "rest")]
    )
    assert to_multiset(branch(numbers_df, conditions)) == Counter(
        [(2, "two"), (6, "two"), (6, "three")]
    )


def test_union_strict_accepts_streams_and_rejects_mismatched_types(spark, tmp_path):
    streams = [
        stream(spark, tmp_path / name, "n int", [[(1,), (None,)]]) for name in "abc"
    ]
    assert run_available_now(union_strict(*streams), tmp_path)[0] == Counter(
        {(1,): 3, (None,): 3}
    )
    with pytest.raises(TypeError):
        union_strict(table(spark, "n int", []), table(spark, "n string", []))


def test_register_view_renames_columns_and_validates_schema(spark):
    df = table(spark, "a int, b string", [(1, "x")])
    register_view(df, "renamed", {"number": "a"}, "number bigint")
    assert spark.table("renamed").dtypes == [("number", "bigint")]
    with pytest.raises(AnalysisException):
        register_view(df, "renamed", schema="a int, missing int")


def test_mapper_runs_setup_and_teardown_once_per_task_even_on_failure(spark, tmp_path):
    class LoggingMapper(PartitionMapper):
        def __init__(self, log_dir, fail):
            self.folder, self.fail = str(log_dir), fail

        def setup(self, task_index):
            self.events = [f"setup {task_index}"]

        def map(self, batch):
            self.events.append("map")
            if self.fail:
                raise ValueError("failing on purpose")
            return batch

        def teardown(self):
            Path(self.folder, uuid.uuid4().hex).write_text(" ".join(self.events))

    def read_logs():
        return sorted(path.read_text() for path in tmp_path.iterdir())

    mapped_df = map_with_lifecycle(
        spark.range(40_000, numPartitions=2),
        LoggingMapper(tmp_path, False),
        "id bigint",
    )
    assert mapped_df.count() == 40_000
    assert read_logs() == ["setup 0 map map", "setup 1 map map"]
    with pytest.raises(PythonException):
        map_with_lifecycle(
            spark.range(1, numPartitions=1), LoggingMapper(tmp_path, True), "id bigint"
        ).collect()
    assert "setup 0 map" in read_logs()

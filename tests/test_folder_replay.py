"""Test that order-independent jobs read multi-file tables in place, without copying them."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sluiceway.jobs import discover_jobs
from sluiceway.sources.tables import read_table, stream_table
from sluiceway.streaming.queries import start
from sluiceway.streaming.replay import Replay
from sluiceway.streaming.runs import ANY_ORDER, StreamRun
from tests.support import to_multiset

NUM_FILES = 5


def split_into_files(data_dir, output_dir, file_prefix):
    for name in ("readings.parquet", "sensor_lines.parquet", "text_lines.parquet"):
        arrow_table = pq.read_table(Path(data_dir, name))
        (output_dir / name).mkdir()
        for part in range(NUM_FILES):
            pq.write_table(
                arrow_table[part::NUM_FILES],
                output_dir / name / f"{file_prefix}-{part}.parquet",
            )
    return str(output_dir)


@pytest.fixture(scope="module")
def folders_dir(awkward_dir, tmp_path_factory):
    return split_into_files(
        awkward_dir, tmp_path_factory.mktemp("folders"), "day (1)+a,b"
    )


@pytest.fixture(scope="module")
def wildcards_dir(awkward_dir, tmp_path_factory):
    return split_into_files(awkward_dir, tmp_path_factory.mktemp("wildcards"), "day[1]")


def test_file_names_with_glob_characters_are_rejected_to_avoid_duplicates(
    spark, wildcards_dir
):
    with pytest.raises(ValueError, match="rename"):
        stream_table(spark, wildcards_dir, "readings")


def test_restart_reads_only_unprocessed_files(spark, folders_dir):
    rows_per_query = []

    def start_collecting():
        rows_per_query.append(Counter())
        writer = run.stream("readings").writeStream.foreachBatch(
            lambda batch_df, _: rows_per_query[-1].update(to_multiset(batch_df))
        )
        return start(writer, run.checkpoint)

    with StreamRun(
        spark, folders_dir, "readings", order=ANY_ORDER, columns=["seq"]
    ) as run:
        run.play(start_collecting, restart=True)
        assert run.folder.names() == ["checkpoint"]
    before, after = rows_per_query
    assert (
        before
        and after
        and before + after
        == to_multiset(read_table(spark, folders_dir, "readings").select("seq"))
    )


@pytest.mark.parametrize(
    "name",
    [
        "bulk_file_archive",
        "latest_reading_upsert",
        "topic_publish_keyed",
        "word_count_resume",
        "live_clock_windows",
    ],
)
def test_job_returns_same_result_without_copying_input(
    spark, wildcards_dir, folders_dir, monkeypatch, name
):
    def run_job(data_dir):
        result_df = discover_jobs()[name](spark, data_dir)
        return to_multiset(
            result_df.groupBy("id").sum("n")
            if name == "live_clock_windows"
            else result_df
        )

    expected = run_job(wildcards_dir)
    monkeypatch.setattr(
        Replay, "__init__", lambda *_: pytest.fail("the table was copied")
    )
    assert expected and run_job(folders_dir) == expected

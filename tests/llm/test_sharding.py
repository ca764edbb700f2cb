"""Test that shards are balanced, deterministic and stratified by source, with contiguous slots."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from sluiceway.llm.sharding import assign_shards, write_shards
from sluiceway.session import session_settings
from tests.llm.corpus import fields, make_edge_case_rows, with_conflicting_columns
from tests.support import table

SCHEMA = "doc_id bigint, text string, source string"


def make_corpus(spark):
    rng = random.Random(2)
    sources = rng.choices(["hot", "warm", "rare", None], [60, 30, 2, 8], k=1_500) + [
        f"own{n}" for n in range(140)
    ]
    rows = [(-1 - i, "text", source) for i, source in enumerate(sources)]
    rows += [(*row, "hot") for row in make_edge_case_rows(rng)]
    return rows, with_conflicting_columns(table(spark, SCHEMA, rows))


def test_shards_are_balanced_and_stratified_by_source(spark):
    rows, documents_df = make_corpus(spark)
    assignments = list(
        fields(
            assign_shards(documents_df, 7), "doc_id", "text", "source", "shard", "slot"
        ).elements()
    )
    assert Counter(row[:3] for row in assignments) == Counter(rows)
    source_totals = Counter(row[2] for row in rows)
    for shard in range(7):
        shard_rows = [row for row in assignments if row[3] == shard]
        assert len(shard_rows) in (len(rows) // 7, len(rows) // 7 + 1)
        assert sorted(row[4] for row in shard_rows) == list(range(len(shard_rows)))
        source_counts = Counter(row[2] for row in shard_rows)
        singleton_count = sum(
            count
            for source, count in source_counts.items()
            if source_totals[source] == 1
        )
        assert 8 <= singleton_count <= 35
        shard_fraction = (len(shard_rows) - singleton_count) / (len(rows) - 140)
        assert all(
            abs(source_counts[source] - shard_fraction * source_totals[source]) <= 2
            for source in ("hot", "warm", "rare", None)
        )


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark):
    _, documents_df = make_corpus(spark)
    columns = ("doc_id", "text", "shard", "slot")
    assignments = fields(assign_shards(documents_df, 7), *columns)
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert (
            fields(assign_shards(documents_df.repartition(5), 7), *columns)
            == assignments
        )
        assert fields(assign_shards(documents_df, 7, seed=1), *columns) != assignments


@pytest.mark.parametrize("count", [0, 3])
def test_handles_fewer_rows_than_shards(spark, count):
    assignments = assign_shards(
        table(spark, SCHEMA, [(None, None, None)] * count), 24
    ).collect()
    assert len({row.shard for row in assignments}) == count and all(
        row.slot == 0 for row in assignments
    )


def test_writes_shards_in_slot_order_without_python_udfs(spark, tmp_path, capsys):
    sharded_df = assign_shards(make_corpus(spark)[1], 3)
    sharded_df.explain()
    assert not re.search(
        "Python|ArrowEval|InArrow|Pandas|SinglePartition", capsys.readouterr().out
    )
    write_shards(sharded_df, 3, tmp_path / "shards")
    slots = [
        pq.ParquetFile(file).read()["slot"].to_pylist()
        for file in tmp_path.glob("shards/*/*.parquet")
    ]
    assert slots == [list(range(550))] * 3

"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.bloom import BloomFilter
from sluiceway.plans.pieces import get_target_chunk_rows
from sluiceway.storage import materialize

DOC_KEY = "doc"
ROW = "row"
GROUP_SIZE = "size"

BROADCAST_ROWS_SETTING = "spark.sluiceway.llm.broadcastRows"
# About 50 MB for the widest broadcast table.
DEFAULT_BROADCAST_ROWS = 250_000
TARGET_KEYS_PER_BLOCK = 32
MAX_KEYS_PER_BLOCK = 128
MIN_ROWS_PER_SALT = 64


def document_key(id_column: str, text_column: str) -> Column:
    """Build a key that identifies a document even when ids are null or duplicated. Keys sort by id, nulls first."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    )


def pack_columns(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack the input columns into the ``ROW`` struct to avoid name collisions with working columns."""
    return rows.select(
        F.struct("*").alias(ROW),
        *(column.alias(name) for name, column in working_columns.items()),
    )


def unpack_columns(
    packed: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the input columns. Each result replaces the column of the same name, or is appended if there is none."""
    # Compute results in an earlier projection so they cannot resolve to a restored column instead of a working one.
    result_struct = F.struct(
        *(column.alias(name) for name, column in (results or {}).items())
    )
    nested = packed.select(ROW, result_struct.alias("added"))
    fields = [
        (struct.name, name)
        for struct in nested.schema
        for name in struct.dataType.names
    ]
    return nested.select(
        *{
            name.lower(): nested[struct][name].alias(name) for struct, name in fields
        }.values()
    )


def row_hash() -> Column:
    """Hash a packed row with columns of any type, for use as a deterministic tie-breaker."""
    return F.xxhash64(F.col(ROW).cast("string"))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a uniform pseudorandom value in [0, 1) that depends only on the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


class DocumentLookup:
    """A materialized lookup table to join with the corpus, with a few fixed-width columns and one row per ``DOC_KEY``.

    A small table is broadcast, so no text is shuffled. A larger one is summarised as a Bloom filter within the same
    row limit, which prefilters the corpus so that little beyond the matching texts is shuffled. The full corpus is
    shuffled only if the table would saturate that filter. All three strategies produce the same result.
    """

    def __init__(self, lookup_df: DataFrame) -> None:
        limit = int(
            lookup_df.sparkSession.conf.get(
                BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)
            )
        )
        self.size = lookup_df.count()
        self._table = F.broadcast(lookup_df) if self.size <= limit else lookup_df
        self._filter = None
        if limit < self.size <= limit * MAX_KEYS_PER_BLOCK:
            self._filter = BloomFilter(
                lookup_df,
                DOC_KEY,
                min(math.ceil(self.size / TARGET_KEYS_PER_BLOCK), limit),
            )

    def join(self, rows: DataFrame) -> DataFrame:
        """Inner-join ``rows`` with the lookup table on ``DOC_KEY``."""
        return (self._filter.split(rows)[0] if self._filter else rows).join(
            self._table, DOC_KEY
        )

    def remove_from(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the lookup table (an anti-join)."""
        if not self._filter:
            return rows.join(self._table, DOC_KEY, "left_anti")
        candidates, unmatched = self._filter.split(rows)
        # Use a left join: Catalyst would push an anti-join below the Bloom filter and shuffle every text anyway.
        flagged = candidates.join(
            self._table.select(DOC_KEY, F.lit(True).alias("_listed")), DOC_KEY, "left"
        )
        return (
            flagged.filter(F.col("_listed").isNull())
            .drop("_listed")
            .unionByName(unmatched)
        )


def salted_join(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], salt_columns: Sequence[str]
) -> DataFrame:
    """Inner-join ``rows`` to a materialized table with one row per key and that key's row count in ``GROUP_SIZE``.

    Rows of a skewed key are salted by the hash of ``salt_columns``, and the matching group row is replicated for
    each salt. There can be only a few skewed keys per shuffle partition.
    """
    num_salts = _salt_counts(groups, keys)
    salted = rows.withColumn("_lane", F.pmod(F.xxhash64(*salt_columns), num_salts))
    replicated = groups.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_lane"]).drop("_lane")


def _salt_counts(groups: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salts for a row's key, a power of two. Hot key hashes are inlined as literals in the plan."""
    total_rows = groups.agg(F.sum(GROUP_SIZE)).first()[0] or 0
    rows_per_salt = max(
        get_target_chunk_rows(groups.sparkSession, total_rows), MIN_ROWS_PER_SALT
    )
    hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    hashes_by_salt_count = defaultdict(list)
    for key_hash, size in (
        groups.filter(F.col(GROUP_SIZE) > rows_per_salt)
        .selectExpr(hash_expr, GROUP_SIZE)
        .collect()
    ):
        hashes_by_salt_count[2 ** (size // rows_per_salt).bit_length()].append(
            f"{key_hash}L"
        )
    # Build a SQL string so that long IN lists reach the JVM in a single call.
    cases = [
        f"WHEN {hash_expr} IN ({', '.join(hashes)}) THEN {num_salts}L"
        for num_salts, hashes in hashes_by_salt_count.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE 1L END" if cases else "1L")


def filter_documents(
    documents: DataFrame, decisions: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Keep one row per document, dropping documents that ``decisions`` marks as not ``kept``.

    ``decisions`` has one row per ``DOC_KEY``, with that key's row count in ``rows``. Only the exceptions are joined
    to the corpus: documents to drop and documents with duplicate rows.
    """
    exceptions = materialize(
        decisions.filter(~F.col("kept") | (F.col("rows") > 1)).select(DOC_KEY, "kept")
    )
    keyed = pack_columns(documents, doc=document_key(id_column, text_column))
    unique_rows = DocumentLookup(exceptions).remove_from(keyed).select(ROW)
    duplicate_lookup = DocumentLookup(exceptions.filter("kept"))
    if not duplicate_lookup.size:
        return unpack_columns(unique_rows)
    deduplicated = (
        duplicate_lookup.join(keyed)
        .groupBy(DOC_KEY)
        .agg(F.min_by(ROW, row_hash()).alias(ROW))
    )
    return unpack_columns(unique_rows.union(deduplicated.select(ROW)))

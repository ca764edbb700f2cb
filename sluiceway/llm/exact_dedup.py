"""Exact deduplication using composable polynomial fingerprints, with every match verified chunk by chunk."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.llm.batches import make_text_udf
from sluiceway.llm.frames import (
    DOC_KEY,
    GROUP_SIZE,
    DocumentLookup,
    document_key,
    salted_join,
    filter_documents,
    bind_once,
    pack_columns,
    unpack_columns,
)
from sluiceway.storage import materialize

Normalizer = Callable[[Column], Column]

# Target number of candidate chunks compared against each replica of the group leader's chunk.
COPIES_PER_SALT = 64
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Powers are split into limbs narrow enough that the sum of byte * limb over a chunk is exact in float64.
_LIMB_BITS = 21
_LIMBS = 3
_MAX_CHUNK_BYTES = 2**24


@dataclass(frozen=True)
class PolynomialHash:
    """The fingerprint ``sum(byte[i] * base**i) % modulus``, computed in chunks of ``chunk_bytes``.

    The hash is composable: ``hash(a + b) == (hash(a) + hash(b) * base**len(a)) % modulus``.
    """

    base: int = 0x1B873593CC9E2D51
    modulus: int = 2**61 - 1
    chunk_bytes: int = 2**16

    def __post_init__(self) -> None:
        if not (
            0 < self.chunk_bytes <= _MAX_CHUNK_BYTES
            and 0 < self.modulus < 2 ** (_LIMB_BITS * _LIMBS)
        ):
            raise ValueError(
                "chunks must hold 1 byte to 16 MiB, and the modulus must fit 63 bits"
            )

    @cached_property
    def _limbs(self) -> np.ndarray:
        factors = repeat(self.base, self.chunk_bytes - 1)
        powers = np.fromiter(
            accumulate(
                factors, lambda power, base: power * base % self.modulus, initial=1
            ),
            np.int64,
        )
        return np.stack(
            [(powers >> (_LIMB_BITS * limb)) % 2**_LIMB_BITS for limb in range(_LIMBS)]
        ).astype(float)

    def term(self, chunk: bytes, offset: int) -> int:
        """Return the fingerprint contribution of a chunk that starts at byte ``offset`` of its text."""
        limb_sums = self._limbs[:, : len(chunk)] @ np.frombuffer(
            chunk, np.uint8
        ).astype(float)
        chunk_hash = sum(
            int(value) << (_LIMB_BITS * limb)
            for limb, value in enumerate(limb_sums.tolist())
        )
        return chunk_hash * pow(self.base, offset, self.modulus) % self.modulus

    def terms(self, chunks: pa.Array, offsets: pa.Array) -> pa.Array:
        pairs = zip(chunks.to_pylist(), offsets.to_pylist())
        return pa.array(
            [
                None if chunk is None else self.term(chunk, offset)
                for chunk, offset in pairs
            ],
            pa.int64(),
        )


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def find_exact_duplicates(
    documents: DataFrame,
    normalize: Normalizer = lower_ascii,
    polynomial: PolynomialHash = PolynomialHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents with identical normalised text, marking the largest id in each group as kept.

    Returns every row with ``keep_id``, ``group_size`` and ``kept`` added. Null text is treated as empty, and null ids
    sort first. Rows with the same id and text get the same result, and each counts towards ``group_size``.
    Fingerprint collisions cost an extra comparison but never affect the result.
    """
    grouped = _group_equal_texts(
        documents, normalize, polynomial, id_column, text_column
    )
    results = {
        "keep_id": F.col("leader.id"),
        "group_size": F.col("group_size"),
        "kept": F.col(DOC_KEY) == F.col("leader"),
    }
    return unpack_columns(
        pack_columns(documents, doc=document_key(id_column, text_column)).join(
            grouped, DOC_KEY
        ),
        results,
    )


def drop_exact_duplicates(
    documents: DataFrame,
    normalize: Normalizer = lower_ascii,
    polynomial: PolynomialHash = PolynomialHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row from each group found by :func:`find_exact_duplicates`."""
    grouped = _group_equal_texts(
        documents, normalize, polynomial, id_column, text_column
    )
    decisions = grouped.select(
        DOC_KEY, "rows", (F.col(DOC_KEY) == F.col("leader")).alias("kept")
    )
    return filter_documents(documents, decisions, id_column, text_column)


def _group_equal_texts(
    documents: DataFrame,
    normalize: Normalizer,
    polynomial: PolynomialHash,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each document key with its row count (``rows``), its group's ``leader`` key and the ``group_size``."""
    texts = documents.select(
        document_key(id_column, text_column).alias(DOC_KEY),
        F.col(text_column).alias("text"),
    )
    chunks = _explode_chunks(
        normalize(F.coalesce("text", F.lit(""))).cast("binary"), polynomial.chunk_bytes
    )
    fingerprints = materialize(
        _compute_fingerprints(texts.select(DOC_KEY, chunks), polynomial)
    )

    pending, verified_dfs = fingerprints, []
    while True:
        candidates = materialize(_find_duplicate_candidates(pending))
        false_positives = materialize(
            _find_false_positives(
                DocumentLookup(candidates)
                .join(texts)
                .select(*candidates.columns, chunks)
            )
        )
        rejected_counts = false_positives.groupBy("leader").agg(
            F.sum("rows").alias("lost")
        )
        verified = candidates.join(false_positives, DOC_KEY, "left_anti").join(
            rejected_counts, "leader", "left"
        )
        verified_dfs.append(
            verified.select(
                DOC_KEY,
                "leader",
                (F.col("claimed") - F.zeroifnull("lost")).alias("group_size"),
            )
        )
        if false_positives.isEmpty():
            break
        # Texts that differ from their leader may still be duplicates of each other.
        pending = fingerprints.join(false_positives, DOC_KEY, "left_semi")

    grouped = fingerprints.join(reduce(DataFrame.union, verified_dfs), DOC_KEY, "left")
    return grouped.withColumns(
        {
            "leader": F.coalesce("leader", DOC_KEY),
            "group_size": F.coalesce("group_size", "rows"),
        }
    )


def _explode_chunks(content: Column, chunk_bytes: int) -> Column:
    """Explode bytes into one row per ``chunk``, with its ``offset`` and the total ``length``. Empty input yields one row."""

    def split_into_chunks(data: Column) -> Column:
        def chunk_at(offset: Column) -> Column:
            chunk = F.substring(data, offset + 1, chunk_bytes)
            return F.struct(
                F.length(data).alias("length"),
                offset.alias("offset"),
                chunk.alias("chunk"),
            )

        return F.transform(
            F.sequence(
                F.lit(0), F.greatest(F.length(data) - 1, F.lit(0)), F.lit(chunk_bytes)
            ),
            chunk_at,
        )

    return F.inline(bind_once(content, split_into_chunks))


def _compute_fingerprints(chunks: DataFrame, polynomial: PolynomialHash) -> DataFrame:
    """Fingerprint each text. Single-chunk texts are hashed map-side; chunks of longer texts are shuffled across tasks."""
    term_udf = make_text_udf(chunks.sparkSession, polynomial.terms, "bigint")
    is_long = F.col("length") > polynomial.chunk_bytes
    partially_hashed = chunks.withColumn(
        "term", term_udf(F.when(~is_long, F.col("chunk")), "offset")
    )
    unhashed_chunk = F.when(is_long, F.col("chunk")).alias("chunk")
    shuffled = partially_hashed.groupBy(
        DOC_KEY, "length", "offset", "term", unhashed_chunk
    ).agg(F.count("*").alias("rows"))
    hashed = shuffled.withColumn(
        "term", F.coalesce("term", term_udf("chunk", "offset"))
    )
    fingerprint = (F.sum(F.col("term").cast("decimal(19)")) % polynomial.modulus).cast(
        "bigint"
    )
    return hashed.groupBy(DOC_KEY, "length").agg(
        fingerprint.alias("fingerprint"), F.max("rows").alias("rows")
    )


def _find_duplicate_candidates(fingerprints: DataFrame) -> DataFrame:
    """Return documents that share a length and fingerprint with another, with the group's largest key as ``leader``."""
    keys = ["length", "fingerprint"]
    aggregates = (
        F.max(DOC_KEY).alias("leader"),
        F.count("*").alias(GROUP_SIZE),
        F.sum("rows").alias("claimed"),
    )
    groups = materialize(
        fingerprints.groupBy(*keys).agg(*aggregates).filter(F.col(GROUP_SIZE) > 1)
    )
    return salted_join(fingerprints, groups, keys, [DOC_KEY]).drop(*keys)


def _find_false_positives(chunks: DataFrame) -> DataFrame:
    """Return candidates with a chunk that differs from their leader's. Comparisons are partitioned by offset and salt."""
    is_leader = F.col(DOC_KEY) == F.col("leader")
    num_salts = F.ceil(F.col(GROUP_SIZE) / COPIES_PER_SALT)
    salts = F.when(is_leader, F.sequence(F.lit(0), num_salts - 1)).otherwise(
        F.array(F.pmod(F.xxhash64(DOC_KEY), num_salts))
    )
    window = Window.partitionBy("leader", "offset", "lane").orderBy(is_leader.desc())
    leader_chunk = F.first("chunk").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    compared = chunks.withColumn("lane", F.explode(salts)).withColumn(
        "differs", F.col("chunk") != leader_chunk
    )
    return compared.filter("differs").select(DOC_KEY, "leader", "rows").distinct()

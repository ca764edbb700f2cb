"""Byte-level BPE tokenization with a given vocabulary: encode text to token ids and decode ids to bytes."""

from __future__ import annotations

import base64
import os
import sys
import weakref
from array import array
from collections.abc import Mapping
from functools import cache, cached_property
from heapq import heapify, heappop, heappush
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.batches import (
    limit_arrow_batch_size,
    build_list_array,
    flatten_list_array,
    make_text_udf,
)
from sluiceway.llm.frames import pack_columns, unpack_columns
from sluiceway.llm.perfect_hash import PerfectHash

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern used by the published 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MEMO_ENTRIES = 500_000
MAX_CACHED_PIECE_LENGTH = 32
_PIECES_AT_ONCE = 2**18
_TOMBSTONE = -1
_UNASSIGNED_CHAR = chr(sys.maxunicode)


@cache
def _build_new_unicode_char_class() -> str:
    """Build a character class of the letters and numbers known to ``regex`` but not to Arrow's Unicode tables.

    Arrow's tables match tiktoken's, so tiktoken treats these characters as unassigned when splitting text.
    """
    all_chars = (
        np.arange(sys.maxunicode, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    candidates = pa.array(
        [*regex.findall(r"[\p{L}\p{N}]", all_chars), _UNASSIGNED_CHAR]
    )
    code_points = np.array(
        list(
            map(
                ord,
                candidates.filter(
                    pc.invert(pc.utf8_is_printable(candidates))
                ).to_pylist(),
            )
        )
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"


class Vocabulary:
    """A BPE vocabulary mapping byte strings to ranks. A token's rank is its id, and lower ranks merge first."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._pattern = regex.compile(pattern)
        self._recent = regex.compile(_build_new_unicode_char_class())
        self._hash = PerfectHash(list(ranks))
        self._byte_ids = [ranks[bytes([value])] for value in range(256)]
        self._slot_ids = [0] * len(ranks)
        self._tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        # Merge table: _merges[left_id][right_id] is the merged id. The extra last entry handles _TOMBSTONE lookups.
        self._merges: list[dict[int, int]] = [{} for _ in range(len(self._tokens) + 1)]
        for token, rank in ranks.items():
            self._slot_ids[self._hash.slot(token)] = rank
            self._tokens[rank] = token
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    self._merges[ranks[token[:split]]][ranks[token[split:]]] = rank

    def __getstate__(self) -> dict[str, object]:
        return {name: value for name, value in vars(self).items() if name != "_memo"}

    @classmethod
    def load(
        cls, path: str | os.PathLike | None = None, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a local file with one base64 token and rank per line. Defaults to the file in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ[TOKENIZER_FOLDER_VARIABLE], DEFAULT_RANK_FILE)
        )
        fields = file.read_bytes().split()
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in zip(fields[::2], fields[1::2])
            },
            pattern,
        )

    def piece_ids(self, piece: bytes) -> list[int]:
        """Encode one pre-token with a single perfect hash lookup, falling back to BPE merges if it is not a token."""
        candidate = self._slot_ids[self._hash.slot(piece)]
        return [candidate] if self._tokens[candidate] == piece else self._merge(piece)

    def _merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges over a linked list of bytes in O(n log n), lowest rank first and leftmost on ties."""
        merges, size = self._merges, len(piece)
        # The extra sentinel node is adjacent to both ends of the list and never merges.
        ids = [*map(self._byte_ids.__getitem__, piece), _TOMBSTONE]
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            (rank, pos)
            for pos in range(size - 1)
            if (rank := merges[ids[pos]].get(ids[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            right = next_pos[pos]
            if merges[ids[pos]].get(ids[right]) != rank:
                continue
            ids[pos], ids[right] = rank, _TOMBSTONE
            left, right = prev_pos[pos], next_pos[right]
            next_pos[pos], prev_pos[right] = right, pos
            if (merged := merges[rank].get(ids[right])) is not None:
                heappush(heap, (merged, pos))
            if (merged := merges[ids[left]].get(rank)) is not None:
                heappush(heap, (merged, left))
        return [token for token in ids if token != _TOMBSTONE]

    @cached_property
    def _memo(self) -> _TokenCache:
        # Each task gets its own copy, so avoid a reference cycle that would let copies accumulate in a reused worker.
        return _TokenCache(weakref.proxy(self))

    @cached_property
    def _token_array(self) -> pa.Array:
        return pa.array(self._tokens, pa.binary())

    def _packed_ids(self, text: str, has_new_unicode: bool) -> bytes:
        """Encode a text as packed int32 ids. ``findall`` is fastest, but very long texts are processed in batches."""
        if len(text) <= _PIECES_AT_ONCE and not has_new_unicode:
            batches = [self._pattern.findall(text, concurrent=False)]
        else:
            matches = self._pattern.finditer(
                self._recent.sub(_UNASSIGNED_CHAR, text) if has_new_unicode else text
            )
            batches = batched(
                (text[match.start() : match.end()] for match in matches),
                _PIECES_AT_ONCE,
            )
        return b"".join(
            b"".join(map(self._memo.__getitem__, pieces)) for pieces in batches
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        non_null_texts = texts.fill_null("")
        has_new_unicode = pc.match_substring_regex(non_null_texts, self._recent.pattern)
        rows = list(
            map(
                self._packed_ids,
                non_null_texts.to_pylist(),
                has_new_unicode.to_pylist(),
            )
        )
        ids = np.frombuffer(b"".join(rows), np.int32)
        return build_list_array(
            ids, np.array([len(row) // ids.itemsize for row in rows])
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, counts = flatten_list_array(id_lists)
        in_range = (ids >= 0) & (ids < len(self._tokens))
        tokens = self._token_array.take(pa.array(ids, pa.int64(), mask=~in_range))
        return pc.binary_join(build_list_array(tokens, counts), b"")


class _TokenCache(dict):
    """A worker-side cache of packed token ids for short pre-tokens. It is cleared when full."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self._vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        packed = array("i", self._vocabulary.piece_ids(piece.encode())).tobytes()
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed
        return packed


def encode_texts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_column: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Add a column with the token ids of each full text, without a shuffle.

    Each pre-token is encoded separately, and special tokens are not recognised. Null or empty text yields an empty
    array, and invalid UTF-8 is replaced with U+FFFD. Every row is encoded independently, including duplicates.
    """
    encode_udf = make_text_udf(documents.sparkSession, vocabulary.encode, "array<int>")
    return documents.withColumn(output, encode_udf(F.make_valid_utf8(text_column)))


def encode_and_decode(
    documents: DataFrame, vocabulary: Vocabulary, *, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` as in :func:`encode_texts`, and ``decoded`` with those ids decoded back to bytes.

    A single UDF needs one Python worker per task instead of two, and avoids sending the ids back to Python.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["token_ids", "decoded"]
        )

    round_trip_udf = make_text_udf(
        documents.sparkSession, round_trip, "token_ids array<int>, decoded binary"
    )
    packed_df = pack_columns(
        documents, coded=round_trip_udf(F.make_valid_utf8(text_column))
    )
    return unpack_columns(
        packed_df, {name: F.col("coded")[name] for name in ("token_ids", "decoded")}
    )


def decode_ids(
    rows: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids_column: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Add a column of decoded bytes. A null array yields empty bytes, and a null or unknown id yields null."""
    limit_arrow_batch_size(rows.sparkSession)

    def decode(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return rows.withColumn(output, F.arrow_udf(decode, "binary")(ids_column))

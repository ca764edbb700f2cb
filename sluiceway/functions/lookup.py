"""Binary search over a small lookup table, without a join."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_MICROSECOND_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


class SortedLookup:
    """A sorted lookup table embedded in the query plan as literals.

    A range join would compare every row with every entry. Binary search takes O(log n) steps per row
    and needs no shuffle.
    """

    def __init__(self, entries: Sequence[str], schema: StructType) -> None:
        """Store the sorted entries as JSON strings, so any number of them can be sent to the JVM in one call."""
        self._entries = entries
        self._type = ArrayType(schema)

    @classmethod
    def collect(cls, df: DataFrame, at_most: int) -> SortedLookup:
        """Build a lookup from the first ``at_most`` rows, sorted by all columns."""
        limited_df = df.orderBy(*df.columns).limit(at_most)
        json_df = limited_df.select(
            F.to_json(F.struct(*df.columns), _MICROSECOND_FORMAT_OPTIONS)
        )
        return cls([entry for (entry,) in json_df.collect()], df.schema)

    def __len__(self) -> int:
        return len(self._entries)

    def entries(self) -> list[Mapping[str, object]]:
        """Return the entries as parsed JSON objects."""
        return [json.loads(entry) for entry in self._entries]

    def with_count(
        self, df: DataFrame, output_col: str, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Add a column counting the entries that match ``predicate``. Matches must form a prefix of the entries.

        Each search step computes one bit of the count in a separate projection. Unlike a loop in a higher-order
        function, this stays within whole-stage code generation.
        """
        match_count = F.col(output_col)
        df = df.withColumn(output_col, F.lit(0))
        for bit in reversed(range(len(self).bit_length())):
            midpoints = self._constant(self._entries[2**bit - 1 :: 2 ** (bit + 1)])
            df = df.withColumn(
                output_col,
                match_count * 2
                + F.when(predicate(F.get(midpoints, match_count)), 1).otherwise(0),
            )
        # The generator stops Catalyst from inlining every step into a downstream filter, doubling its size per step.
        return df.withColumn(output_col, F.explode(F.array(match_count)))

    def with_last(
        self, df: DataFrame, output_col: str, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Add a column with the last entry of the prefix matching ``predicate``, or null if no entry matches."""
        counts_df = self.with_count(df, output_col, predicate)
        return counts_df.withColumn(
            output_col, F.get(self._constant(self._entries), F.col(output_col) - 1)
        )

    def _constant(self, entries: Sequence[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(entries)}]"), self._type, _MICROSECOND_FORMAT_OPTIONS
        )

"""Samples a corpus so that its token distribution matches target shares across several columns at once.

Iterative proportional fitting, or raking (Deming and Stephan, 1940), assigns a factor to each value of each column.
A document's sampling probability is the product of its factors, capped at 1.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.batches import make_text_udf
from sluiceway.llm.frames import (
    BROADCAST_ROWS_SETTING,
    DEFAULT_BROADCAST_ROWS,
    pack_columns,
    deterministic_uniform,
    unpack_columns,
)
from sluiceway.llm.texts import TextBuffer
from sluiceway.storage import materialize, new_work_folder

# Maximum number of cells (value combinations) to fit on the driver. Larger inputs use Spark jobs, with the same result.
LOCAL_CELLS_SETTING = "spark.sluiceway.llm.localCells"
DEFAULT_LOCAL_CELLS = 1_000_000
MAX_ITERATIONS = 500
TOLERANCE = 1e-9
# Shorter words are mostly stop words, which carry no topic signal.
CONTENT_WORD_BYTES = 6
# Prevents factors from overflowing when targets are infeasible.
_MAX_FACTOR = 1e30


@dataclass(frozen=True)
class ExplicitMargin:
    """Target weights for specific values of a column (null allowed), with one ``rest`` weight for all others combined."""

    column: str
    weights: Mapping[object, float]
    rest: float = 0.0

    def named_values(self, level_totals: DataFrame) -> list[object]:
        return list(self.weights)

    def target_weight(self, level_totals: DataFrame, keep_share: float) -> Column:
        return F.lit([float(weight) for weight in (*self.weights.values(), self.rest)])[
            F.col("level")
        ]


@dataclass(frozen=True)
class SmoothedMargin:
    """Target weights from token counts raised to ``exponent``: 1 preserves the corpus shares, 0 makes them uniform.

    Each value gets its own target unless ``named`` is set, in which case all but the ``named`` largest are pooled.
    A rare value's sampling rate is capped halfway between ``keep_share`` and 1, so that it neither shrinks the
    whole sample nor overconstrains the other columns.
    """

    column: str
    exponent: float = 0.7
    named: int | None = None

    def named_values(self, level_totals: DataFrame) -> list[object] | None:
        if self.named is None:
            return None
        return [
            row.level
            for row in level_totals.orderBy(F.desc("tokens"), "level")
            .limit(self.named)
            .collect()
        ]

    def target_weight(self, level_totals: DataFrame, keep_share: float) -> Column:
        tokens, scale = F.col("tokens"), 0.0
        cap = tokens * (1 + keep_share) / 2
        smoothed_weight = tokens**self.exponent
        # Redistribute the excess from capped values to the others until no further value reaches its cap.
        while True:
            is_capped = smoothed_weight * scale >= cap
            remaining_budget = F.sum(
                tokens * keep_share - F.when(is_capped, cap).otherwise(0)
            )
            next_scale = level_totals.agg(
                F.try_divide(
                    remaining_budget, F.sum(F.when(~is_capped, smoothed_weight))
                )
            ).first()[0]
            if next_scale is None or next_scale <= scale * (1 + TOLERANCE):
                return F.least(smoothed_weight * scale, cap)
            scale = next_scale


Margin = ExplicitMargin | SmoothedMargin
BALANCED_MARGINS = (
    SmoothedMargin("source"),
    SmoothedMargin("lang"),
    SmoothedMargin("topic"),
)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling factors for a data mixture.

    Attributes:
        values: The named values of each column, or None if every value is its own level.
        factors: For each column, a table with the ``factor`` of each ``level`` that has tokens; other levels default
            to 0. A level is the raw value or, if values are named, its index among them, with all others pooled last.
        tokens: Expected number of tokens in a sample.
        gap: Maximum absolute difference between an expected share and its target. Close to 0 unless the corpus
            cannot meet all targets at once.
    """

    values: Mapping[str, Sequence[object] | None]
    factors: Mapping[str, DataFrame]
    tokens: float
    gap: float


def fit_mixture(
    documents: DataFrame,
    margins: Sequence[Margin] = BALANCED_MARGINS,
    *,
    keep_share: float = 0.6,
    tokens: str = "n_words",
) -> Mixture:
    """Fits sampling factors by raking the corpus's token counts to the margins' targets.

    The sample targets ``keep_share`` of all tokens. Documents are never oversampled, so it is smaller if a value has
    too few tokens to fill its share. A single aggregation sums the tokens per cell (combination of values). Any
    number of cells is supported; they are collected to the driver only if they fit within ``LOCAL_CELLS_SETTING``.

    Null is treated as a regular value. Null and negative token counts are treated as 0. The share of a value with
    no tokens is redistributed to the others.
    """
    columns = [margin.column for margin in margins]
    level_columns = _level_column_names(margins)
    token_sum = (
        F.sum(F.greatest(F.col(tokens), F.lit(0))).cast("double").alias("tokens")
    )
    cells = materialize(
        documents.groupBy(
            *(F.col(c).alias(name) for c, name in zip(columns, level_columns))
        ).agg(token_sum)
    )
    values_by_margin = [
        margin.named_values(_sum_tokens_by_level(cells, name))
        for margin, name in zip(margins, level_columns)
    ]
    if any(named_values is not None for named_values in values_by_margin):
        levels = [
            _encode_level(F.col(name), named_values).alias(name)
            for name, named_values in zip(level_columns, values_by_margin)
        ]
        cells = materialize(cells.groupBy(*levels).agg(F.sum("tokens").alias("tokens")))
    cells = cells.filter(F.col("tokens") > 0)

    shares, token_limits = zip(
        *(
            _compute_target_shares(
                _sum_tokens_by_level(cells, name), margin, keep_share
            )
            for margin, name in zip(margins, level_columns)
        )
    )
    fits_in_memory = cells.count() <= int(
        documents.sparkSession.conf.get(LOCAL_CELLS_SETTING, str(DEFAULT_LOCAL_CELLS))
    )
    factors, expected_tokens, gap = (
        _fit_in_memory if fits_in_memory else _fit_in_spark
    )(cells, shares, min(token_limits))
    return Mixture(
        values=dict(zip(columns, values_by_margin)),
        factors=dict(zip(columns, factors)),
        tokens=expected_tokens,
        gap=gap,
    )


def _compute_target_shares(
    level_totals: DataFrame, margin: Margin, keep_share: float
) -> tuple[DataFrame, float]:
    """Returns the target ``share`` of each ``level`` and the maximum token budget for a sample with those shares."""
    totals = materialize(level_totals)
    weight = margin.target_weight(totals, keep_share)
    total_tokens, total_weight, min_tokens_per_weight = totals.agg(
        F.sum("tokens"), F.sum(weight), F.min(F.try_divide("tokens", weight))
    ).first()
    if not total_weight:
        return totals.select("level", F.lit(0.0).alias("share")), 0.0
    return totals.select("level", (weight / total_weight).alias("share")), min(
        keep_share * total_tokens, min_tokens_per_weight * total_weight
    )


def _fit_in_memory(
    cells: DataFrame, shares: Sequence[DataFrame], budget: float
) -> tuple[list[DataFrame], float, float]:
    """Collects the cells and fits the mixture on the driver. Returns the factors, expected tokens and gap."""
    spark = cells.sparkSession
    cell_table = cells.toArrow()
    margins = [share.toArrow() for share in shares]
    levels = [
        pc.index_in(level, margin["level"]).to_numpy()
        for level, margin in zip(cell_table.columns, margins)
    ]
    target_shares = [margin["share"].to_numpy() for margin in margins]
    factors, expected_tokens = fit_raking_factors(
        cell_table["tokens"].to_numpy(),
        levels,
        [budget * share for share in target_shares],
    )
    fitted_shares = [
        _safe_divide(
            np.bincount(level, expected_tokens, len(share)), expected_tokens.sum()
        )
        for level, share in zip(levels, target_shares)
    ]
    gap = max(
        np.abs(fitted - target).max(initial=0)
        for fitted, target in zip(fitted_shares, target_shares)
    )
    factor_tables = (
        pa.table({"level": margin["level"], "factor": factor})
        for margin, factor in zip(margins, factors)
    )
    factor_dfs = [
        _broadcast_if_small(materialize(spark.createDataFrame(table)), len(table))
        for table in factor_tables
    ]
    return factor_dfs, float(expected_tokens.sum()), float(gap)


def _fit_in_spark(
    cells: DataFrame, shares: Sequence[DataFrame], budget: float
) -> tuple[list[DataFrame], float, float]:
    """Distributed version of :func:`fit_raking_factors`: one aggregation per step, collecting no cells or factors."""
    level_columns = _level_column_names(shares)
    work_dir = new_work_folder(cells.sparkSession)
    total_tokens = cells.agg(F.sum("tokens")).first()[0]
    level_counts = [share.count() for share in shares]
    factors = [
        _broadcast_if_small(share.withColumn("factor", F.lit(1.0)), num_levels)
        for share, num_levels in zip(shares, level_counts)
    ]
    tokens = F.col("tokens")
    target = F.col("share") * budget
    updated_factor = F.least(
        F.col("factor") * F.coalesce(F.try_divide(target, tokens), F.lit(0.0)),
        F.lit(_MAX_FACTOR),
    )

    def compute_marginal(margin_index: int) -> DataFrame:
        scaled_cells = _with_probability(cells, factors).withColumn(
            "tokens", tokens * F.col("probability")
        )
        level_totals = _sum_tokens_by_level(
            scaled_cells, level_columns[margin_index]
        ).withColumnRenamed("level", "summed")
        return level_totals.join(
            factors[margin_index], F.col("summed").eqNullSafe(F.col("level"))
        )

    for iteration in range(MAX_ITERATIONS):
        residuals = []
        for margin_index, num_levels in enumerate(level_counts):
            update = compute_marginal(margin_index).select(
                "level",
                "share",
                updated_factor.alias("factor"),
                (tokens - target).alias("miss"),
            )
            checkpoint = materialize(update, work_dir / f"{iteration}/{margin_index}")
            factors[margin_index] = _broadcast_if_small(checkpoint, num_levels)
            residuals.append(checkpoint.select("miss"))
        if iteration:
            (work_dir / str(iteration - 1)).remove()
        if (
            reduce(DataFrame.union, residuals).agg(F.max(F.abs("miss"))).first()[0]
            <= TOLERANCE * total_tokens
        ):
            break
    expected_tokens = compute_marginal(0).agg(F.sum(tokens)).first()[0]
    max_share_error = F.max(F.abs(tokens / (expected_tokens or 1) - F.col("share")))
    gap = max(
        compute_marginal(margin_index).agg(max_share_error).first()[0]
        for margin_index in range(len(shares))
    )
    return [table.select("level", "factor") for table in factors], expected_tokens, gap


def fit_raking_factors(
    cell_tokens: np.ndarray, levels: Sequence[np.ndarray], targets: Sequence[np.ndarray]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Rakes the cells to each margin in turn, capped at their token counts. Returns the factors and scaled cells."""
    factors = [np.ones(len(target)) for target in targets]

    def scale_cells() -> np.ndarray:
        return cell_tokens * np.minimum(
            np.prod([factor[level] for factor, level in zip(factors, levels)], axis=0),
            1,
        )

    for _ in range(MAX_ITERATIONS):
        max_residual = 0.0
        for factor, level, target in zip(factors, levels, targets):
            marginal = np.bincount(level, scale_cells(), len(target))
            max_residual = max(max_residual, np.abs(marginal - target).max(initial=0))
            np.minimum(factor * _safe_divide(target, marginal), _MAX_FACTOR, out=factor)
        if max_residual <= TOLERANCE * cell_tokens.sum():
            break
    return factors, scale_cells()


def sample_mixture(
    documents: DataFrame,
    mixture: Mixture,
    *,
    identity: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Adds each row's sampling ``probability`` and a boolean ``sampled`` flag.

    Sampling uses a seeded hash of the ``identity`` columns, so duplicate rows are kept or dropped together. Rows
    are shuffled only when a column's factor table is too large to broadcast.
    """
    levels = [
        _encode_level(F.col(column), named_values)
        for column, named_values in mixture.values.items()
    ]
    random_value = deterministic_uniform(seed, F.lit("mixture"), *identity)
    packed = pack_columns(
        documents, draw=random_value, **dict(zip(_level_column_names(levels), levels))
    )
    weighted = _with_probability(packed, list(mixture.factors.values()))
    probability = F.col("probability")
    return unpack_columns(
        weighted, {"probability": probability, "sampled": F.col("draw") < probability}
    )


def with_word_count_and_topic(
    documents: DataFrame, topic_bits: int = 3, *, text_column: str = "text"
) -> DataFrame:
    """Adds ``n_words`` as a token count, and a coarse ``topic`` for corpora without topic labels.

    The topic is a SimHash of the text's content word counts over ``topic_bits`` random hyperplanes, so texts with
    similar vocabularies tend to share a topic. Null and empty texts get 0 words and topic 0.
    """
    features_udf = make_text_udf(
        documents.sparkSession,
        partial(_compute_word_counts_and_topics, topic_bits),
        "words long, topic int",
    )
    packed = pack_columns(documents, found=features_udf(F.make_valid_utf8(text_column)))
    return unpack_columns(
        packed, {"n_words": F.col("found.words"), "topic": F.col("found.topic")}
    )


def _compute_word_counts_and_topics(topic_bits: int, column: pa.Array) -> pa.Array:
    texts = TextBuffer(pc.utf8_lower(column))
    is_content_word = texts.word_ends - texts.word_starts >= CONTENT_WORD_BYTES
    hashes = texts.word_hashes[is_content_word]
    text_indices = texts.word_owners[is_content_word]
    topics = np.zeros(texts.count, np.int32)
    for bit in range(topic_bits):
        topics[
            np.bincount(text_indices, (hashes >> bit & 1) - 0.5, texts.count) > 0
        ] += (1 << bit)
    return pa.StructArray.from_arrays([texts.word_counts, topics], ["words", "topic"])


def _with_probability(df: DataFrame, factors: Sequence[DataFrame]) -> DataFrame:
    """Joins each row to the factors of its levels and adds their product, capped at 1, as ``probability``."""
    factor_exprs = []
    for level_column, table in zip(_level_column_names(factors), factors):
        join_key = f"{level_column}_key"
        factor_column = f"{level_column}_factor"
        df = df.join(
            table.select("level", "factor").toDF(join_key, factor_column),
            F.col(level_column).eqNullSafe(F.col(join_key)),
            "left",
        )
        factor_exprs.append(F.coalesce(factor_column, F.lit(0.0)))
    return df.withColumn(
        "probability", F.least(reduce(operator.mul, factor_exprs), F.lit(1.0))
    )


def _broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    max_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    return F.broadcast(df) if row_count <= max_rows else df


def _sum_tokens_by_level(cells: DataFrame, level_column: str) -> DataFrame:
    return cells.groupBy(F.col(level_column).alias("level")).agg(
        F.sum("tokens").alias("tokens")
    )


def _level_column_names(margins: Sequence[object]) -> list[str]:
    return [f"level_{i}" for i in range(len(margins))]


def _encode_level(value: Column, named_values: Sequence[object] | None) -> Column:
    """Encodes a value as its index in ``named_values``, or the list's length if absent. No-op if the list is None."""
    if named_values is None:
        return value
    map_entries = [
        F.lit(x)
        for i, named_value in enumerate(named_values)
        if named_value is not None
        for x in (named_value, i)
    ]
    index = (
        F.try_element_at(F.create_map(*map_entries), value)
        if map_entries
        else F.lit(None)
    )
    null_index = named_values.index(None) if None in named_values else len(named_values)
    return F.coalesce(
        index, F.when(value.isNull(), null_index), F.lit(len(named_values))
    )


def _safe_divide(dividend: np.ndarray, divisor: np.ndarray | float) -> np.ndarray:
    """Divides element-wise, returning 0 where the divisor is 0."""
    return np.divide(dividend, divisor, out=np.zeros(len(dividend)), where=divisor > 0)

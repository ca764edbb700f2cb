"""Split hot LSH buckets, where otherwise dissimilar texts share boilerplate, without losing any matching pair.

A bucket's *template* holds the most frequent value at each signature position, and a member's *deviations* are its
values that differ from the template. A pair that survives pruning differs in at most ``d`` positions. A member with
more than ``d`` deviations is *loose*. If either member of such a pair is loose, the two share one of their first
``d + 1`` deviations (prefix filtering; Chaudhuri et al., 2006). Members are therefore assigned to one small sub-bucket
per prefix deviation, and loose members can be removed from the original bucket.

This holds for any template, so templates and the buckets to split can be chosen from a sample: they affect
performance but never the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.frames import GROUP_SIZE, salted_join, deterministic_uniform
from sluiceway.llm.minhash import SIGNATURE_VALUE_BYTES, SimilarityConfig
from sluiceway.storage import materialize

SAMPLE_SHARE = 1 / 128
# Below this many loose members, pairwise comparison is cheaper than splitting the bucket.
MIN_LOOSE_NODES = 8_192


def split_crowds(
    members: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame | None:
    """Return the ``node`` to ``group`` assignments after splitting hot buckets, or None if none is worth splitting.

    Args:
        members: Materialized table with a ``node``, its bucket as ``group`` and the bucket's ``GROUP_SIZE``.
        signatures: The ``signature`` of each ``node``.
    """
    sampled_members = members.filter(
        (F.col(GROUP_SIZE) > MIN_LOOSE_NODES)
        & (deterministic_uniform(0, "node") < SAMPLE_SHARE)
    )
    if sampled_members.isEmpty():
        return None
    sample = materialize(
        sampled_members.select("group", "node", GROUP_SIZE).join(signatures, "node")
    )
    templates = materialize(_build_signature_templates(sample, similarity))

    deviations = F.col("own")
    prefix_length = similarity.most_mismatches + 1
    is_loose = F.size(deviations) >= prefix_length
    sample_deviations = salted_join(
        sample.drop(GROUP_SIZE), templates, ["group"], ["node"]
    ).withColumn("own", _positions_differing_from_template(similarity))
    hot_buckets = (
        sample_deviations.filter(is_loose)
        .groupBy("group")
        .count()
        .filter(F.col("count") > MIN_LOOSE_NODES * SAMPLE_SHARE)
    )
    hot_templates = materialize(templates.join(hot_buckets, "group", "left_semi"))
    if hot_templates.isEmpty():
        return None

    assignments = members.select("node", "group")
    hot_members = salted_join(assignments, hot_templates, ["group"], ["node"]).join(
        signatures, "node"
    )
    prefix_keys = F.transform(
        F.slice(deviations, 1, prefix_length),
        lambda place: F.xxhash64("group", place, _value("signature", place)),
    )
    member_deviations = hot_members.withColumn(
        "own", _positions_differing_from_template(similarity)
    )
    reassignments = materialize(
        member_deviations.select(
            "node", "group", is_loose.alias("leaves"), prefix_keys.alias("keys")
        )
    )
    retained = assignments.join(
        reassignments.filter("leaves"), ["node", "group"], "left_anti"
    )
    return retained.union(reassignments.select("node", F.explode("keys")))


def _build_signature_templates(
    sample: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``template`` and ``GROUP_SIZE`` of each ``group``. Only one value per position is collected."""
    size = F.max(GROUP_SIZE).alias(GROUP_SIZE)
    exploded = sample.withColumn("place", F.explode(_signature_positions(similarity)))
    grouped = exploded.groupBy(
        "group", "place", _value("signature", F.col("place")).alias("value")
    )
    value_counts = grouped.agg(F.count("*").alias("votes"), size)
    modes = value_counts.groupBy("group", "place").agg(
        F.max(F.struct("votes", "value"))["value"].alias("value"), size
    )
    values = F.sort_array(F.collect_list(F.struct("place", "value")))["value"]
    template = F.aggregate(values, F.lit(b""), lambda acc, value: F.concat(acc, value))
    return modes.groupBy("group").agg(template.alias("template"), size)


def _positions_differing_from_template(similarity: SimilarityConfig) -> Column:
    return F.filter(
        _signature_positions(similarity),
        lambda place: _value("signature", place) != _value("template", place),
    )


def _signature_positions(similarity: SimilarityConfig) -> Column:
    return F.sequence(F.lit(0), F.lit(similarity.values - 1))


def _value(signature_column: str, place: Column) -> Column:
    return F.substring(
        signature_column, place * SIGNATURE_VALUE_BYTES + 1, SIGNATURE_VALUE_BYTES
    )

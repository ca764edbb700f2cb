"""Near-duplicate detection on word shingles, using MinHash LSH, Bayesian pruning and exact verification.

1. Documents with identical shingle sets are collapsed into a single node.
2. Nodes whose signatures match on an LSH band become candidate pairs. Pairs that survive Bayesian pruning connect
   nodes into candidate clusters. Only signatures are shuffled at this stage, and buckets skewed by a common
   passage are split first.
3. Each candidate's shingles are loaded and sent to its cluster once, regardless of how many bands it shares.
   Within a cluster, every candidate pair that survives pruning is verified exactly.

Pairs exist only inside tasks, which emit link counts and a spanning forest: at most one output row per input row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.batches import make_text_udf
from sluiceway.llm.components import connected_components
from sluiceway.llm.crowds import split_crowds
from sluiceway.llm.frames import (
    DOC_KEY,
    GROUP_SIZE,
    DocumentLookup,
    document_key,
    salted_join,
    filter_documents,
)
from sluiceway.llm.minhash import (
    SHINGLES_AND_SIGNATURE_SCHEMA,
    SKETCH_SCHEMA,
    SIGNATURE_VALUE_BYTES,
    SimilarityConfig,
    compute_jaccard_similarities,
)
from sluiceway.llm.tiles import Pairs, TileBatch, link_groups
from sluiceway.storage import materialize

BLOCK_NODES = 512
BLOCK_SHINGLES = 2**19


def jaccard_join(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Self-joins a corpus on the Jaccard similarity of word shingles.

    Returns one row per document with its id, ``n_links`` (the number of other documents that meet the similarity
    threshold), and ``class_id`` and ``class_size`` (the smallest id and the size of its connected component).

    Texts that are null or contain no words have no links. Rows with the same id and text count as one document,
    and null ids sort first.

    Exact duplicates need no pairwise comparisons. Neither do near duplicates within half the maximum distance of
    their cluster's pivot, since Jaccard distance satisfies the triangle inequality. Links among less similar
    documents must be counted pairwise.
    """
    classes = _find_duplicate_classes(
        documents, similarity, (1 + similarity.threshold) / 2, id_column, text_column
    )
    id_columns = F.col(DOC_KEY)["id"].alias(id_column), F.col("leader.id").alias(
        "class_id"
    )
    return classes.select(*id_columns, "class_size", "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keeps exactly one unmodified row per ``jaccard_join`` duplicate class: the one with the smallest id.

    Link counts are not needed here, so texts that match their cluster's pivot skip further comparisons.
    """
    classes = _find_duplicate_classes(
        documents, similarity, similarity.threshold, id_column, text_column
    )
    keep_flags = classes.select(
        DOC_KEY, "rows", (F.col(DOC_KEY) == F.col("leader")).alias("kept")
    )
    return filter_documents(documents, keep_flags, id_column, text_column)


def _find_duplicate_classes(
    documents: DataFrame,
    similarity: SimilarityConfig,
    close: float,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Returns each document's key, row count (``rows``), class ``leader`` key, ``class_size`` and ``n_links``.

    Texts with a similarity of at least ``close`` to the pivot of a large cluster are treated as mutually linked.
    """
    text = F.make_valid_utf8(text_column).alias("text")
    texts = documents.select(document_key(id_column, text_column).alias(DOC_KEY), text)
    sketch_udf = make_text_udf(
        documents.sparkSession, similarity.sketches, SKETCH_SCHEMA
    )
    raw_sketches = texts.select(DOC_KEY, sketch_udf("text").alias("sketch")).select(
        DOC_KEY, "sketch.*"
    )
    distinct_sketches = raw_sketches.groupBy(*raw_sketches.columns).agg(
        F.count("*").alias("rows")
    )
    sketches = materialize(
        distinct_sketches.withColumn("node", F.monotonically_increasing_id())
    )

    agg_exprs = (
        F.min("node").alias("node"),
        F.min(DOC_KEY).alias(DOC_KEY),
        F.count("*").alias("copies"),
    )
    nodes = materialize(
        sketches.filter(F.col("shingles") > 0)
        .groupBy("digest", "shingles", "signature")
        .agg(*agg_exprs)
    )
    verified_links = _verify_clusters(
        nodes, _find_shared_bands(nodes, similarity), texts, similarity, close
    )

    singleton_defaults = {
        "leader": F.col(DOC_KEY),
        "class_size": F.lit(1),
        "n_links": F.lit(0),
    }
    linked_docs = salted_join(
        sketches, _summarize_linked_nodes(nodes, verified_links), ["digest"], [DOC_KEY]
    ).select(DOC_KEY, *singleton_defaults)
    output_columns = (
        F.coalesce(name, default).alias(name)
        for name, default in singleton_defaults.items()
    )
    return sketches.join(linked_docs, DOC_KEY, "left").select(
        DOC_KEY, "rows", *output_columns
    )


def _find_shared_bands(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materializes one row per band that a ``node`` shares with another node, with the LSH bucket as ``group``."""
    band_bytes = similarity.band_values * SIGNATURE_VALUE_BYTES
    bucket_keys = (
        F.xxhash64(F.lit(i), F.substring("signature", i * band_bytes + 1, band_bytes))
        for i in range(similarity.bands)
    )
    bands = _materialize_shared_buckets(
        nodes.select("node", F.explode(F.array(*bucket_keys)).alias("group"))
    )
    split_bands = split_crowds(bands, nodes.select("node", "signature"), similarity)
    return (
        bands if split_bands is None else _materialize_shared_buckets(split_bands)
    ).drop(GROUP_SIZE)


def _materialize_shared_buckets(bucketed_nodes: DataFrame) -> DataFrame:
    """Materializes the rows of multi-row buckets, adding ``GROUP_SIZE``, ``pivot`` and the number of ``blocks``."""
    bucket_stats = bucketed_nodes.groupBy("group").agg(
        F.count("*").alias(GROUP_SIZE), F.min("node").alias("pivot")
    )
    candidates = salted_join(
        bucketed_nodes,
        materialize(bucket_stats.filter(F.col(GROUP_SIZE) > 1)),
        ["group"],
        ["node"],
    )
    members = candidates.withColumns(
        {
            "blocks": F.ceil(F.col(GROUP_SIZE) / BLOCK_NODES),
            "copies": F.lit(1).cast("bigint"),
        }
    )
    return materialize(members)


def _find_candidate_clusters(
    nodes: DataFrame, bands: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Returns the cluster id, as ``group``, of each ``node`` in a candidate pair that survives pruning."""

    def with_signatures(df: DataFrame) -> DataFrame:
        return df.join(nodes.select("node", "signature"), "node")

    candidate_links = link_groups(
        bands, with_signatures, partial(_prune_candidate_pairs, similarity)
    )
    components = connected_components(candidate_links.select("node", "root").distinct())
    return components.union(components.select("root", "root").distinct()).toDF(
        "node", "group"
    )


def _prune_candidate_pairs(
    similarity: SimilarityConfig, tiles: TileBatch
) -> Iterator[Pairs]:
    signatures = similarity.signature_matrix(tiles.rows["signature"])
    return (similarity.prune(signatures, *pairs) for pairs in tiles.pairs())


def _verify_clusters(
    nodes: DataFrame,
    bands: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    close: float,
) -> DataFrame:
    """Looks up the candidates' texts and links them by exact Jaccard similarity within each cluster."""
    clusters = _find_candidate_clusters(nodes, bands, similarity)
    candidates = materialize(
        nodes.join(clusters, "node").select(
            "group", "node", DOC_KEY, "copies", "shingles"
        )
    )
    cluster_size = F.count("*")
    pivot = F.min_by("node", DOC_KEY)
    num_blocks = F.ceil(
        F.least(
            F.greatest(cluster_size / BLOCK_NODES, F.sum("shingles") / BLOCK_SHINGLES),
            cluster_size,
        )
    )
    cluster_stats = candidates.groupBy("group").agg(
        cluster_size.alias(GROUP_SIZE), num_blocks.alias("blocks"), pivot.alias("pivot")
    )
    candidate_texts = (
        DocumentLookup(candidates)
        .join(texts)
        .select("group", "node", "copies", "text")
        .distinct()
    )
    members = materialize(
        salted_join(
            candidate_texts, materialize(cluster_stats), ["group"], ["node"]
        ).drop(GROUP_SIZE)
    )
    shingle_udf = make_text_udf(
        texts.sparkSession, similarity.signed_sets, SHINGLES_AND_SIGNATURE_SCHEMA
    )

    def with_shingles(df: DataFrame) -> DataFrame:
        return df.withColumn("set", shingle_udf("text")).select(
            *df.drop("text").columns, "set.*"
        )

    buckets = bands.select(
        "node", F.col("group").alias("bucket"), (F.col("blocks") > 1).alias("crowded")
    )
    return link_groups(
        members, with_shingles, partial(_verified_pairs, similarity, close), buckets
    )


def _verified_pairs(
    similarity: SimilarityConfig, close: float, tiles: TileBatch
) -> Iterator[Pairs]:
    signatures = similarity.signature_matrix(tiles.rows["signature"])
    shingle_sets = tiles.rows["shingles"].combine_chunks()
    for start, end in pairwise(tiles.bounds):
        left, right = np.hstack(
            [similarity.prune(signatures, *pairs) for pairs in tiles.pairs(start, end)]
        )
        if len(left):
            threshold = close if tiles.is_screened[start] else similarity.threshold
            is_match = (
                compute_jaccard_similarities(
                    shingle_sets[start:end], left - start, right - start
                )
                >= threshold
            )
            yield left[is_match], right[is_match]


def _summarize_linked_nodes(nodes: DataFrame, verified_links: DataFrame) -> DataFrame:
    """Returns the class leader, class size and link count per ``digest``, for nodes with links or exact duplicates."""
    link_counts = verified_links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_with_roots = nodes.join(link_counts, "node", "left").join(
        connected_components(verified_links["node", "root"]), "node", "left"
    )
    n_links = F.zeroifnull("links") + F.col("copies") - 1
    root = F.coalesce("root", "node")
    node_stats = nodes_with_roots.select(
        "digest", DOC_KEY, "copies", root.alias("root"), n_links.alias("n_links")
    )
    linked_nodes = materialize(node_stats.filter(F.col("n_links") > 0))
    agg_exprs = (
        F.min(DOC_KEY).alias("leader"),
        F.sum("copies").alias("class_size"),
        F.count("*").alias(GROUP_SIZE),
    )
    joined = salted_join(
        linked_nodes,
        materialize(linked_nodes.groupBy("root").agg(*agg_exprs)),
        ["root"],
        ["digest"],
    )
    return materialize(
        joined.select(
            "digest",
            "leader",
            "class_size",
            "n_links",
            F.col("copies").alias(GROUP_SIZE),
        )
    )

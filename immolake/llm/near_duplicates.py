"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

1. Exact duplicates are collapsed into one *node*, whose signature assigns it one bucket per band.
2. Each node is verified against one bucket leader. This connects most of each group, regardless
   of its size, with one comparison per member.
3. Bucket members that are still in different groups are verified pairwise, unless their set sizes
   rule out a match. Buckets are therefore never capped and no candidate is skipped.

Shared passages or many variants of one text can produce large buckets of texts that are below the
similarity threshold. Before step 2, members of large buckets are therefore reassigned to smaller
buckets keyed by their rarest shingles. This is the prefix and positional filtering of PPJoin (Xiao
et al., WWW 2008), which introduces no false negatives among those members.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immolake.llm.frames import (
    map_text_batches,
    null_to_empty,
    restore_columns,
    stash_columns,
)
from immolake.llm.superminhash import (
    compute_band_keys,
    extract_shingles,
    hash_shingles,
    compute_signatures,
)
from immolake.llm.union_find import union_find
from immolake.operators.joins import measured_lookup
from immolake.sources.scratch import materialize, materialize_with_cleanup

# Above this bucket size, counting shingles is cheaper than verifying the pairs it prunes.
_LARGE_BUCKET_THRESHOLD = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters.

    Texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``percent`` percent. A pair with similarity s shares no bucket with a probability of about
    (1 - s ** rows) ** bands. With the defaults, that is 1 in 4 million at the threshold and 1 in a
    billion at 80%.
    """

    percent: int = 75
    words: int = 5
    bands: int = 40
    rows: int = 4


def mark_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's smallest key) and ``kept``.

    Every match is verified on the full shingle sets of untruncated texts. A text that is null or
    has no words never matches. Duplicate rows get the same result, and a null key is kept only if
    its group has no non-null key. Empty input produces empty output.
    """
    marked_df = _join_duplicate_groups(
        docs, lambda: _find_duplicate_groups(docs, config, key, text), key, text
    )
    return restore_columns(
        marked_df, docs, n_shingles="size", component_id="component_id", kept="kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``mark_near_duplicates`` keeps, with only their original columns."""
    marked_df = _join_duplicate_groups(
        docs,
        lambda: _find_duplicate_groups(docs, config, key, text).filter("rivals"),
        key,
        text,
    )
    return restore_columns(marked_df.filter("kept"), docs)


def _text_digest(text: str) -> Column:
    return F.unhex(F.sha2(null_to_empty(text), 256))


def _join_duplicate_groups(
    docs: DataFrame, build_groups: Callable[[], DataFrame], key: str, text: str
) -> DataFrame:
    df = stash_columns(docs, id=key, digest=_text_digest(text))
    groups = materialize_with_cleanup(docs.sparkSession, build_groups)
    df = measured_lookup(df, groups, ["digest"], spread_by="id")
    component_id = F.coalesce("first_id", "id")
    return df.withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(F.col("id"))}
    )


def _find_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig, key: str, text: str
) -> DataFrame:
    """Return ``digest``, ``size``, ``first_id`` and ``rivals`` for each distinct text.

    ``first_id`` is the group's smallest key, and ``rivals`` flags texts that have exact or near
    duplicates.
    """
    texts = docs.select(F.col(key).alias("id"), null_to_empty(text).alias("text"))
    nodes = materialize(_build_nodes(texts, config))
    members = materialize(_get_shared_bucket_members(nodes))
    candidate_texts = materialize(_get_candidate_texts(members, nodes, texts))
    members = materialize(_split_large_buckets(members, candidate_texts, config))

    edges = _verified(_pair_with_leaders(members), candidate_texts, config)
    roots = union_find(edges)
    remaining_edges = _verified(
        _find_remaining_candidate_pairs(members, roots), candidate_texts, config
    )
    if not remaining_edges.isEmpty():
        roots = union_find(remaining_edges.union(roots.select("root", "node")))

    nodes = materialize(measured_lookup(nodes.drop("buckets"), roots, ["node"]))
    min_ids = (
        nodes.dropna(subset="root").groupBy("root").agg(F.min("id").alias("first_id"))
    )
    nodes = nodes.withColumns(
        {"linked": F.isnotnull("root"), "root": F.coalesce("root", "node")}
    )
    return measured_lookup(
        nodes, materialize(min_ids), ["root"], spread_by="node"
    ).selectExpr(
        "digest",
        "size",
        "if(size > 0, nvl(first_id, id), NULL) AS first_id",
        "linked OR copies > 1 AS rivals",
    )


def _build_nodes(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text, with a node id, its smallest key and its LSH buckets."""
    shingle_size = config.words
    num_bands = config.bands
    signature_length = config.bands * config.rows

    def compute_buckets(batch: pa.RecordBatch) -> list:
        shingles, sizes = hash_shingles(batch["text"], shingle_size)
        band_keys = compute_band_keys(
            compute_signatures(shingles, sizes, signature_length), num_bands
        )
        offsets = np.append(0, np.cumsum(sizes > 0) * num_bands)
        buckets = pa.ListArray.from_arrays(offsets, band_keys[sizes > 0].ravel())
        return [batch["id"], batch["digest"], sizes, buckets]

    schema = (
        f"id {dict(texts.dtypes)['id']}, digest binary, size long, buckets array<long>"
    )
    return (
        map_text_batches(
            texts.withColumn("digest", _text_digest("text")), compute_buckets, schema
        )
        .groupBy("digest", "size", "buckets")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _get_shared_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of every bucket that contains more than one node."""
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    shared_buckets = materialize(
        shared_buckets.selectExpr(
            "bucket", f"count > {_LARGE_BUCKET_THRESHOLD} AS crowded"
        )
    )
    return measured_lookup(
        members, shared_buckets, ["bucket"], "inner", spread_by="node"
    )


def _get_candidate_texts(
    members: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return one row with the text of each node that shares a bucket."""
    candidates = members.groupBy("node").agg(F.max("crowded").alias("crowded"))
    candidates = measured_lookup(
        nodes.select("node", "id", "digest"), candidates, ["node"], "inner"
    )
    joined_df = measured_lookup(
        texts, materialize(candidates), ["id"], "inner", null_safe=True
    )
    joined_df = joined_df.filter(_text_digest("text") == F.col("digest"))
    return joined_df.select("node", "crowded", "text").distinct()


def _split_large_buckets(
    members: DataFrame, candidate_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Split large buckets and add ``reach``, the largest set size that a member could match.

    Two sets are paired in the bucket of their rarest shared shingle. In that bucket, ``private``
    counts a member's even rarer shingles, which cannot contribute to the overlap.
    """
    threshold_pct = config.percent
    shingle_size = config.words

    def explode_shingles(batch: pa.RecordBatch) -> list:
        shingles, sizes = hash_shingles(batch["text"], shingle_size)
        return [
            shingles.view(np.int64),
            np.repeat(batch["node"], sizes),
            np.repeat(sizes, sizes),
        ]

    schema = "bucket long, node long, size long"
    shingles = materialize(
        map_text_batches(candidate_texts.filter("crowded"), explode_shingles, schema)
    )
    shared_shingles = materialize(
        shingles.groupBy("bucket").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    return (
        measured_lookup(
            shingles, shared_shingles, ["bucket"], "inner", spread_by="node"
        )
        .select(
            *shingles.columns, F.row_number().over(frequency_window).alias("overlap")
        )
        .filter(f"100L * overlap >= {threshold_pct} * size")
        .union(members.filter("NOT crowded").select(*shingles.columns, "size"))
        .withColumn("private", F.expr("size - overlap"))
        .withColumn(
            "reach",
            F.expr(f"{100 + threshold_pct} * overlap div {threshold_pct} - size"),
        )
        .drop("overlap")
    )


def _pair_with_leaders(members: DataFrame) -> DataFrame:
    """Pair each node with its most frequent bucket leader.

    The leader is the bucket's most representative member: the one with the lowest ``private``.
    """
    leader = F.min(F.struct("private", "size", "node", "reach")).alias("leader")
    leaders = materialize(members.groupBy("bucket").agg(leader))
    return (
        measured_lookup(members, leaders, ["bucket"], "inner", spread_by="node")
        .filter("node != leader.node AND size <= leader.reach AND leader.size <= reach")
        .groupBy(F.col("leader.node").alias("one"), F.col("node").alias("other"))
        .count()
        .groupBy("other")
        .agg(F.expr("max(struct(count, one)).one AS one"))
    )


def _find_remaining_candidate_pairs(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return pairs that share a bucket, pass the size filter and are not yet connected.

    Members are grouped by bucket and component root. These groups are joined before individual
    members, so a bucket containing a single component contributes only one row to the self-join.
    """
    members = measured_lookup(members, roots, ["node"])
    members = members.withColumn("root", F.coalesce("root", "node"))
    members = materialize(members)
    group_keys = ["bucket", "root"]
    groups = members.groupBy(group_keys).agg(
        F.expr(
            "struct(count(*) AS count, root, min(size) AS size, max(reach) AS reach) AS small"
        )
    )
    groups = materialize(groups.drop("root"))
    right_groups = groups.toDF("bucket", "large")
    group_pairs = materialize(
        measured_lookup(
            groups, right_groups, ["bucket"], "inner", spread_by="small.root"
        )
        .filter(
            "small < large AND small.size <= large.reach AND large.size <= small.reach"
        )
        .selectExpr("bucket", "small.root AS root", "large")
    )
    node_group_pairs = materialize(
        measured_lookup(members, group_pairs, group_keys, "inner", spread_by="node")
        .filter("size <= large.reach AND large.size <= reach")
        .selectExpr(
            "bucket", "large.root AS root", "struct(node, size, reach) AS partner"
        )
    )
    return (
        measured_lookup(
            members, node_group_pairs, group_keys, "inner", spread_by="node"
        )
        .filter("size <= partner.reach AND partner.size <= reach")
        .selectExpr(
            "least(node, partner.node) AS one", "greatest(node, partner.node) AS other"
        )
        .distinct()
    )


def _verified(
    pairs: DataFrame, candidate_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Materialize the pairs whose exact Jaccard similarity meets the threshold."""
    threshold_pct = config.percent
    shingle_size = config.words

    def verify_batch(batch: pa.RecordBatch) -> list:
        texts = (
            batch[name].cast(pa.binary()).to_pylist() for name in ("text", "other_text")
        )
        is_match, previous_text = [], None
        for left_text, right_text in zip(*texts):
            if left_text != previous_text:
                left_shingles = extract_shingles(left_text, shingle_size)
                previous_text = left_text
            right_shingles = extract_shingles(right_text, shingle_size)
            overlap = len(left_shingles & right_shingles)
            is_match.append(
                100 * overlap
                >= threshold_pct * (len(left_shingles) + len(right_shingles) - overlap)
            )
        return batch.select(["one", "other"]).filter(is_match).columns

    joined_df = pairs = materialize(pairs)
    for join_key, other_key, text_col in (
        ("other", "one", "other_text"),
        ("one", "other", "text"),
    ):
        texts = candidate_texts.select("node", "text").toDF(join_key, text_col)
        paired_texts = measured_lookup(
            texts, pairs.select(join_key).distinct(), [join_key], "left_semi"
        )
        joined_df = measured_lookup(
            joined_df, paired_texts, [join_key], "inner", spread_by=other_key
        )
    return materialize(
        map_text_batches(joined_df, verify_batch, "one long, other long")
    )

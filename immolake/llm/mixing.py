"""Mix sources to target weights using hash-based sampling, without sorting the documents.

Each document gets a deterministic sampling hash from its key. A source is repeated for as many full
epochs as fit its target, and the remainder is filled with documents whose hash is below a
threshold. A histogram of tokens by source and hash prefix locates the bucket containing that
threshold, and only that bucket is refined further. Hashes do not depend on the budget, so mixes
are nested: a smaller mix is a subset of every larger one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immolake.functions.columns import ColumnOrName, as_column
from immolake.llm.frames import null_to_empty, restore_columns, stash_columns
from immolake.operators.joins import lookup
from immolake.operators.ordering import add_row_number
from immolake.sources.scratch import materialize

# Each histogram splits a hash range into 2**10 buckets.
_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 10


def word_count(text: ColumnOrName) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(r"\S+")).cast("long")


def assign_cyclic_weights(
    df: DataFrame, weights: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, in code point order with nulls last."""
    sources = materialize(df.select(F.col(source).alias("source")).distinct())
    ranked_df = add_row_number(sources, [F.asc_nulls_last("source")], "rank", start=0)
    weight = F.get(
        F.lit(list(map(float, weights))), (F.col("rank") % len(weights)).cast("int")
    )
    return ranked_df.select("source", weight.alias("weight"))


@dataclass(frozen=True)
class MixPlan:
    """A per-source sampling plan for one or more token budgets.

    ``thresholds`` has one row per ``share`` and ``source``, with its ``source_size``, ``target``,
    full ``epochs`` and ``threshold``. A document gets one extra copy if its sampling hash
    (``draw``) is below the threshold.
    """

    thresholds: DataFrame
    shares: tuple[float, ...]
    source: str
    draw: Column

    def count_copies(self, docs: DataFrame, share: float) -> DataFrame:
        """Add ``source_size``, ``target`` and each document's number of ``copies`` in the mix.

        Sources missing from the plan get zero copies and nulls in the other two columns.
        """
        copies_df = self._with_copies(docs, share)
        return restore_columns(
            copies_df, docs, source_size="source_size", target="target", copies="copies"
        )

    def take(self, docs: DataFrame, share: float) -> DataFrame:
        """Return the mix, with each row of ``docs`` appearing once per planned copy."""
        repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
        return restore_columns(
            self._with_copies(docs, share).withColumn("repeat", repeats), docs
        )

    def _with_copies(self, docs: DataFrame, share: float) -> DataFrame:
        if share not in self.shares:
            raise ValueError(
                f"the plan was made for the shares {self.shares}, not for {share}"
            )
        df = stash_columns(docs, source=self.source, draw=self.draw)
        share_thresholds = self.thresholds.filter(F.col("share") == share)
        df = lookup(df, share_thresholds, ["source"], null_safe=True, spread_by="draw")
        return df.withColumn(
            "copies", F.expr("nvl(epochs, 0) + if(draw < threshold, 1, 0)")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    shares: Sequence[float],
    token_count: ColumnOrName,
    max_epochs: int = 2,
    source: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> MixPlan:
    """Plan one mix for each budget in ``shares``, given as a fraction of all tokens.

    ``weights`` has one ``weight`` per ``source``. Each target is capped at ``max_epochs`` times the
    source's size, and the excess is redistributed to the other sources by weight. Documents are
    never split, and each source ends up within half a document of its target.

    Null is treated as a regular source, and sources without a positive weight are excluded. A null
    or negative token count is treated as 0. Rows with the same key, including null, are sampled
    together. Empty input produces an empty plan.
    """
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), key), 64 - _SAMPLE_HASH_BITS
    )
    tokens = F.greatest(as_column(token_count).cast("long"), F.lit(0))
    hashed_df = materialize(
        docs.select(source, sample_hash, tokens).toDF("source", "draw", "tokens")
    )

    source_sizes = hashed_df.groupBy("source").agg(F.sum("tokens").alias("source_size"))
    sources = lookup(
        source_sizes, weights.select("source", "weight"), ["source"], null_safe=True
    )
    sources = materialize(
        sources.withColumn("weight", F.expr("greatest(double(weight), 0)"))
    )

    shares = tuple(dict.fromkeys(map(float, shares)))
    targets = reduce(
        DataFrame.union,
        (_compute_token_targets(sources, share, max_epochs) for share in shares),
    )
    thresholds = lookup(
        targets,
        _compute_sampling_thresholds(hashed_df, targets),
        ["share", "source"],
        null_safe=True,
    )
    return MixPlan(materialize(thresholds), shares, source, sample_hash)


def _compute_token_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate the token budget by weighted water-filling, so uncapped sources take the excess."""
    weight = F.col("weight")
    max_tokens = F.col("source_size") * float(max_epochs)
    tokens_per_weight = 0.0
    while True:
        is_below_cap = weight * tokens_per_weight < max_tokens
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_below_cap, 0.0).otherwise(max_tokens)),
            F.sum(F.when(is_below_cap, weight)),
        ).first()
        next_estimate = (
            (share * total_tokens - capped_tokens) / uncapped_weight
            if uncapped_weight
            else tokens_per_weight
        )
        if next_estimate <= tokens_per_weight:
            break
        tokens_per_weight = next_estimate
    targets = sources.select(
        F.lit(share).alias("share"),
        "source",
        "source_size",
        F.least(max_tokens, weight * tokens_per_weight).alias("target"),
    )
    return targets.withColumn(
        "epochs", F.expr("int(nvl(try_divide(target, source_size), 0))")
    )


def _compute_sampling_thresholds(hashed_df: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each sampling threshold by refining its boundary bucket down to a single hash value.

    That value is included in the sample unless excluding it gets closer to the target.
    """
    hashed_df = hashed_df.filter("tokens > 0")
    pending = targets.selectExpr(
        "share", "source", "0L AS parent", "target - epochs * source_size AS wanted"
    )
    bucket_window = Window.partitionBy("share", "source").orderBy("bucket")
    remaining_tokens = F.col("wanted") - (
        F.sum("tokens").over(bucket_window) - F.col("tokens")
    )
    resolved = []
    for shift in range(_SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        hashed_df = hashed_df.withColumn("bucket", F.shiftright("draw", shift))
        histogram = hashed_df.groupBy("source", "bucket").agg(
            F.sum("tokens").alias("tokens"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        histogram = histogram.withColumn("parent", F.shiftright("bucket", _BUCKET_BITS))
        boundary_buckets = materialize(
            lookup(histogram, pending, ["source", "parent"], "inner", null_safe=True)
            .withColumn("wanted", remaining_tokens)
            .filter("wanted > 0 AND wanted <= tokens")
        )
        resolved.append(boundary_buckets.filter("low = high"))
        unresolved = boundary_buckets.filter("low < high")
        if unresolved.isEmpty():
            break
        join_keys = ["source", "bucket"]
        hashed_df = materialize(
            lookup(
                hashed_df,
                unresolved.select(join_keys),
                join_keys,
                "left_semi",
                null_safe=True,
            )
        )
        pending = unresolved.selectExpr("share", "source", "bucket AS parent", "wanted")
    return reduce(DataFrame.union, resolved).selectExpr(
        "share", "source", "low + if(2 * wanted >= tokens, 1, 0) AS threshold"
    )

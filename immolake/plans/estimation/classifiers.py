"""Classifiers that predict a listing's transaction or property type from its other raw columns.

The model is naive Bayes over hashed terms. It is a table derived from counts by fold, term and
label over all labelled rows. Scoring is a join, so any number of labels is supported.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immolake.operators.joins import lookup
from immolake.plans.cleaning.steps import standardize
from immolake.plans.estimation.folds import NUM_FOLDS, assign_fold
from immolake.schema import NUMERIC_COLUMNS, ROOM_COLUMNS
from immolake.sources.scratch import drop_scratch_tables, materialize
from immolake.sources.sizing import (
    is_small,
    materialize_for_join,
    repartition_if_single_split,
)

_NUM_HASH_BUCKETS = 2**20
_SMOOTHING = 0.2

# Labels with less than this share of a term's rows are pooled for that term. This keeps the model
# small for terms common to all labels, while preserving terms that are predictive of a rare label.
_OWN_COUNT_SHARE = 0.02

# Each scoring task holds one sum per (row, label) pair, so the task count scales with row count.
_ROWS_PER_TASK = 100_000


def _with_terms(listings: DataFrame, categorical_column: str) -> DataFrame:
    """Add ``terms``: hashed title unigrams, bigrams, binned numbers and ``categorical_column``."""
    title = F.coalesce(F.lower("titre"), F.lit(""))
    words = F.regexp_extract_all(title, F.lit(r"([\p{L}\p{N}]++)"))
    bigrams = "transform(words, (word, i) -> hash(word, get(words, i + 1)))"
    feature_exprs = {
        "prix": "floor(log2(prix))",
        "surface": "floor(3 * log2(surface))",
        "unit_price": "floor(log2(prix) - log2(surface))",
        "built": "floor(annee_construction / 20)",
        "layout": "floor(2 * log2(surface)), nb_chambres",
        **{name: name for name in (*ROOM_COLUMNS, categorical_column)},
    }
    feature_hashes = ", ".join(
        f"hash('#{name}', {expr})" for name, expr in feature_exprs.items()
    )
    tokenized = listings.withColumn(
        "words", F.transform(words, lambda word: F.hash(word))
    )
    terms = f"transform(concat(words, {bigrams}, array({feature_hashes})), x -> pmod(x, {_NUM_HASH_BUCKETS}))"
    return tokenized.withColumn("terms", F.array_distinct(F.expr(terms)))


def predict_class_probabilities(
    raw: DataFrame, target: str, label: Column, *kept: Column
) -> DataFrame:
    """Return ``row_id``, ``label``, the ``kept`` columns and a map of class ``probabilities``.

    ``target`` is ``transaction`` or ``type_bien``; ``label`` is derived from its normalized text
    and is null for unlabelled rows. The map only includes classes with a weight for at least one
    of the row's terms, and is null if none of those terms appear in the training folds.
    """
    categorical_column = "type_bien" if target == "transaction" else "transaction"
    parsed = standardize(
        repartition_if_single_split(raw, "row_id"),
        "transaction",
        "type_bien",
        *NUMERIC_COLUMNS,
    )
    examples = materialize(
        _with_terms(parsed, categorical_column).select(
            "row_id", label.alias("label"), *kept, assign_fold(), "terms"
        )
    )
    labelled = examples.dropna(subset="label")
    model = _compute_term_weights(labelled, _explode_terms(labelled, "label"))
    parallelism = raw.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, examples.count() // _ROWS_PER_TASK + 1)
    scores = (
        _join_term_weights(examples, model, num_partitions)
        .groupBy("row_id", "label")
        .agg(F.expr("ln(max(prior)) + double(sum(weight)) AS score"))
        .groupBy("row_id")
        .agg(F.expr("sort_array(collect_list(struct(score, label)), false) AS ranked"))
        .withColumn(
            "odds", F.expr("transform(ranked, one -> exp(one.score - ranked[0].score))")
        )
    )
    softmax = "transform(odds, own -> own / aggregate(odds, 0D, (total, next) -> total + next))"
    predictions = scores.selectExpr(
        "row_id", f"map_from_arrays(ranked.label, {softmax}) AS probabilities"
    )
    return (
        examples.drop("fold", "terms")
        .repartition(num_partitions, "row_id")
        .join(predictions, "row_id", "left")
    )


def _explode_terms(examples: DataFrame, column: str) -> DataFrame:
    return examples.select(column, "fold", F.explode("terms").alias("term"))


def _join_term_weights(
    examples: DataFrame, model: DataFrame, num_partitions: int
) -> DataFrame:
    """Join each row's terms to the model weights, partitioning the result by ``row_id``.

    A broadcast join preserves partitioning, so with a small model the shuffle can run before the
    explode and join increase the row count.
    """

    def join_weights(rows: DataFrame) -> DataFrame:
        terms = _explode_terms(rows, "row_id")
        return lookup(terms, model, ["fold", "term"], "inner", spread_by="row_id")

    if is_small(model):
        return join_weights(examples.repartition(num_partitions, "row_id"))
    return join_weights(examples).repartition(num_partitions, "row_id")


def _count_out_of_fold(
    rows: DataFrame, keys: list[str], count_column: str
) -> DataFrame:
    """For each fold, count the rows per key across all other folds."""
    other_folds = F.expr(f"explode(array_remove(sequence(0, {NUM_FOLDS - 1}), fold))")
    counts = rows.groupBy("fold", *keys).count().withColumn("fold", other_folds)
    return counts.groupBy("fold", *keys).agg(F.sum("count").alias(count_column))


def _compute_term_weights(examples: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute each term's log-likelihood ratio for a label relative to the pooled labels.

    Weights are decimals so that their sums are deterministic regardless of row order.
    """
    totals = materialize_for_join(_count_out_of_fold(examples, [], "all_rows"))
    label_counts = materialize(
        lookup(_count_out_of_fold(examples, ["label"], "label_rows"), totals, ["fold"])
    )
    term_label_counts = materialize(
        _count_out_of_fold(terms, ["term", "label"], "rows")
    )
    term_counts = materialize_for_join(
        term_label_counts.groupBy("fold", "term").agg(F.sum("rows").alias("term_rows"))
    )
    unpooled = lookup(
        term_label_counts, term_counts, ["fold", "term"], spread_by="label"
    )
    unpooled = unpooled.filter(F.col("rows") >= _OWN_COUNT_SHARE * F.col("term_rows"))
    unpooled = lookup(unpooled, label_counts, ["fold", "label"], spread_by="term")

    def smooth_frequency(rows: Column, group_size: Column) -> Column:
        return (
            F.zeroifnull(F.try_divide(rows, group_size)) * F.col("all_rows")
            + _SMOOTHING
        )

    term_window = Window.partitionBy("fold", "term")
    pooled_frequency = smooth_frequency(
        F.col("term_rows") - F.sum("rows").over(term_window),
        F.col("all_rows") - F.sum("label_rows").over(term_window),
    )
    weight = F.log(
        smooth_frequency(F.col("rows"), F.col("label_rows")) / pooled_frequency
    ).cast("decimal(8, 5)")
    prior = F.expr("label_rows / all_rows AS prior")
    model = materialize(
        unpooled.select("fold", "term", "label", prior, weight.alias("weight"))
    )
    drop_scratch_tables(totals, label_counts, term_label_counts, term_counts)
    return model


def predict_class() -> Column:
    """Return the most likely class in ``probabilities``, or null if there is none."""
    candidates = "arrays_zip(map_values(probabilities), map_keys(probabilities))"
    return F.expr(f"array_max({candidates})['1']")

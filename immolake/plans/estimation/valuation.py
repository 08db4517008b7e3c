"""Hedonic pricing model for estimating the fair price of a property.

Log price is modeled as a ridge regression on property and date features, solved in a single pass
over the data, plus city and district premiums. The premiums are computed as group means, so the
model scales to any number of locations.
"""

from functools import partial

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.operators.joins import lookup
from immolake.plans.estimation.folds import NUM_FOLDS, assign_fold
from immolake.schema import PLACE_COLUMNS, ROOM_COLUMNS
from immolake.session import run_concurrently
from immolake.sources.scratch import materialize

_NUM_HASHED_FEATURES = 1024
_RIDGE_REG_PARAM = 0.001

# Pseudo-count of listings used to shrink a location's premium toward that of its parent.
_PRIOR_WEIGHT = 2

_CATEGORICAL_FEATURES = {
    "transaction": "transaction",
    "type": "transaction, type_bien",
    "decade": "annee_construction div 10",
    "quarter": "trunc(date_publication, 'quarter')",
    **{name: f"if({name} > 8, 8, {name})" for name in ROOM_COLUMNS},
}


def estimate_fair_prices(listings: DataFrame) -> DataFrame:
    """Return ``row_id``, ``transaction``, ``prix`` and a cross-fitted ``fair_prix`` per listing.

    The listings must have a finite, positive price and area.
    """
    predictions = _with_property_estimates(materialize(_build_training_data(listings)))
    districts, cities = _compute_location_premiums(predictions)
    join = partial(lookup, null_safe=True, spread_by="row_id")
    enriched = join(
        join(predictions, cities, ["fold", "ville"]),
        districts,
        ["fold", *PLACE_COLUMNS],
    )
    premium_expr = (
        f"(coalesce(excess, 0) + {_PRIOR_WEIGHT} * coalesce(city_premium, 0))"
        f" / (coalesce(listings, 0) + {_PRIOR_WEIGHT})"
    )
    # Clamp the exponent so the estimate is always a finite, positive double.
    fair_price_expr = f"exp(greatest(-700, least(700, estimates[fold] + {premium_expr}))) AS fair_prix"
    return enriched.selectExpr("row_id", "transaction", "prix", fair_price_expr)


def _build_training_data(listings: DataFrame) -> DataFrame:
    token_exprs = ", ".join(
        f"concat_ws('=', '{name}', {expr})"
        for name, expr in _CATEGORICAL_FEATURES.items()
    )
    passthrough_columns = ("row_id", "transaction", "prix", *PLACE_COLUMNS)
    raw_features = listings.select(
        *passthrough_columns,
        assign_fold(),
        F.log("prix").alias("label"),
        F.log("surface").alias("log_surface"),
        F.expr(f"array({token_exprs}) AS traits"),
    )
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="hashed", numFeatures=_NUM_HASHED_FEATURES
    )
    assembler = VectorAssembler(
        inputCols=["log_surface", "hashed"], outputCol="features"
    )
    vectors = assembler.transform(hashing_tf.transform(raw_features))
    return vectors.select(*passthrough_columns, "fold", "label", "features")


def _fit_fold_model(
    examples: DataFrame, held_out: int
) -> LinearRegressionModel | float:
    """Fit a regression on all folds but ``held_out``; return a constant if labels do not vary."""
    training = examples.filter(f"fold != {held_out}")
    min_label, max_label = training.selectExpr("min(label)", "max(label)").first()
    if min_label == max_label:
        return min_label or 0.0
    return LinearRegression(solver="normal", regParam=_RIDGE_REG_PARAM).fit(training)


def _with_property_estimates(examples: DataFrame) -> DataFrame:
    """Add ``estimates``: each fold model's predicted log price, before location premiums."""
    fit_tasks = [partial(_fit_fold_model, examples, fold) for fold in range(NUM_FOLDS)]
    prediction_columns = [f"estimate_{fold}" for fold in range(NUM_FOLDS)]
    for name, model in zip(
        prediction_columns,
        run_concurrently(examples.sparkSession, fit_tasks),
        strict=True,
    ):
        if isinstance(model, float):
            examples = examples.withColumn(name, F.lit(model))
        else:
            examples = model.setPredictionCol(name).transform(examples)
    return examples.withColumn("estimates", F.array(*prediction_columns))


def _compute_location_premiums(predictions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return district residual totals and city premiums from each fold's training rows."""
    districts = materialize(
        predictions.select("*", F.posexplode("estimates").alias("held_out", "estimate"))
        .filter("fold != held_out")
        .groupBy(F.col("held_out").alias("fold"), *PLACE_COLUMNS)
        .agg(F.expr("sum(label - estimate) AS excess"), F.expr("count(*) AS listings"))
    )
    city_premium = F.expr(
        f"sum(excess) / (sum(listings) + {_PRIOR_WEIGHT}) AS city_premium"
    )
    return districts, districts.groupBy("fold", "ville").agg(city_premium)

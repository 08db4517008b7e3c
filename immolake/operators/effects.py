"""Least-squares effects of one categorical column, controlling for others.

The normal equations are solved with a conjugate gradient variant that needs one pass per iteration
(Chronopoulos and Gear, 1989). The unknowns are stored as DataFrame rows, so columns can have any
cardinality, and only two sums per iteration are collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.operators.joins import lookup
from immolake.sources.scratch import drop_scratch_tables, materialize

# Convergence tolerance for the residual, relative to the variation in the values. Also used as a
# ridge term, so that rounding errors cannot stall convergence when effects are unidentifiable.
_TOLERANCE = 1e-13


def fit_adjusted_effects(
    df: DataFrame, value_col: str, factor: str, controls: Sequence[str]
) -> DataFrame:
    """Fit ``value_col`` as additive effects of ``factor`` and ``controls``; none may be null.

    Returns each level of ``factor`` with its ``row_count`` and ``effect``, centred to a
    row-weighted mean of zero. The input is scanned once, to compute a count and a mean per
    combination of levels.
    """
    columns = [factor, *controls]
    level_keys = F.array(
        *(F.concat(F.lit(f"{i}="), name) for i, name in enumerate(columns))
    )
    cells = df.groupBy(columns).agg(
        F.count("*").alias("rows"), F.avg(value_col).alias("mean")
    )
    cells = materialize(cells.select(level_keys.alias("levels"), "rows", "mean"))
    factor_level = (
        F.expr("substr(level, 3)").cast(dict(df.dtypes)[factor]).alias(factor)
    )
    solution_df = _solve_effects(cells, len(columns)).filter("startswith(level, '0=')")
    effects = solution_df.select(factor_level, "row_count", "effect")
    mean_effect = effects.agg(
        F.expr("sum(effect * row_count) / sum(row_count)")
    ).scalar()
    return effects.withColumn("effect", F.col("effect") - mean_effect)


def _solve_effects(cells: DataFrame, num_factors: int) -> DataFrame:
    """Solve for each level's ``effect``, using level row counts as a Jacobi preconditioner."""
    grand_mean = cells.agg(F.expr("sum(mean * rows) / sum(rows)")).first()[0] or 0.0
    deviation = F.col("mean") - grand_mean
    sum_of_squares = cells.agg(F.sum(deviation**2 * F.col("rows"))).first()[0] or 0.0
    levels = (
        cells.withColumn("level", F.explode("levels"))
        .groupBy("level")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(deviation * F.col("rows")).alias("residual"),
        )
        .withColumns(dict.fromkeys(["effect", "direction", "response"], F.lit(0.0)))
    )
    levels = state_df = materialize(levels)
    prev_error = alpha = float("inf")
    while True:
        prev_state_df = state_df
        state_df = materialize(_with_fitted_change(levels, cells, num_factors))
        drop_scratch_tables(prev_state_df)
        error, curvature = state_df.selectExpr(
            "sum(residual * residual / row_count)", "sum(pull * residual / row_count)"
        ).first()
        if not (error or 0.0) > _TOLERANCE**2 * sum_of_squares:
            return state_df
        beta = error / prev_error
        alpha = error / (curvature - beta * error / alpha)
        prev_error = error
        direction = F.expr("residual / row_count") + beta * F.col("direction")
        response = F.col("pull") + beta * F.col("response")
        levels = state_df.withColumns(
            {
                "direction": direction,
                "response": response,
                "effect": F.col("effect") + alpha * direction,
                "residual": F.col("residual") - alpha * response,
            }
        ).drop("pull")


def _with_fitted_change(
    levels: DataFrame, cells: DataFrame, num_factors: int
) -> DataFrame:
    """Add ``pull``, the product of the regularized normal matrix and the preconditioned residual.

    This is the change in each level's fitted total if every effect moved by its mean residual.
    """
    mean_residuals = levels.selectExpr("level", "residual / row_count AS move")
    cells = cells.withColumn("moved", F.lit(0.0))
    for factor_index in range(num_factors):
        cells = cells.withColumn("level", F.col("levels")[factor_index])
        cells = lookup(cells, mean_residuals, ["level"], spread_by="levels")
        cells = cells.selectExpr("levels", "rows", "moved + move AS moved")
    deltas_df = cells.selectExpr("explode(levels) AS level", "moved * rows AS pull")
    joined_df = levels.join(
        deltas_df.groupBy("level").agg(F.sum("pull").alias("pull")), "level"
    )
    return joined_df.withColumn("pull", F.col("pull") + _TOLERANCE * F.col("residual"))

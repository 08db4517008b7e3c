"""Test distributed quantiles against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from immolake.operators.quantiles import (
    approximate_quantiles,
    collect_quantiles,
    exact_quantiles,
)

PROBABILITIES = {
    "lowest": 0,
    "q1": 0.25,
    "p40": 0.4,
    "median": 0.5,
    "p99": 0.99,
    "highest": 1,
}


def generate_edge_case_groups():
    rng = np.random.default_rng(1)
    return {
        "spread": rng.lognormal(12, 3, 500),
        "signed": np.append(rng.normal(0, 1e-3, 300), [0.0, -0.0] * 20),
        "crowded": 1e6 + rng.permutation(400) * 2.0**-30,
        "hot value": np.append(rng.integers(0, 2000, 200), [1000] * 100),
        "extreme": np.array([-1e300, -5e-300, 0.0, 5e-300, 1e300]),
        "pair": np.array([1.0, 2.0]),
        None: np.array([7.0]),
    }


def test_exact_quantiles_match_numpy(table, any_size):
    groups = generate_edge_case_groups()
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    invalid_rows = [
        ("pair", None),
        ("pair", np.nan),
        ("pair", -np.inf),
        ("only nulls", None),
    ]
    df = table("name string, x double", rows + invalid_rows)

    actual = {
        row.name: row
        for row in exact_quantiles(df, "x", PROBABILITIES, ["name"]).collect()
    }

    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        assert actual[name].value_count == len(values)
        expected = np.quantile(values, list(PROBABILITIES.values()))
        np.testing.assert_array_max_ulp(np.array(actual[name][2:]), expected, maxulp=2)


def test_weights_are_equivalent_to_repeated_rows(table, any_size):
    rows = [(1, 3), (2, 0), (5, 1), (9, 4)]
    actual = exact_quantiles(
        table("x int, n bigint", rows), "x", PROBABILITIES, weight="n"
    ).first()
    repeated = np.repeat(*zip(*rows))
    assert list(actual) == pytest.approx(
        [8, *np.quantile(repeated, list(PROBABILITIES.values()))]
    )


def test_ungrouped_all_null_input_returns_zero_count_and_null_quantile(table, any_size):
    result_df = exact_quantiles(table("x double", [(None,)]), "x", {"median": 0.5})
    assert result_df.collect() == [(0, None)]


def test_collect_quantiles_returns_none_for_all_null_column(table):
    df = table("a int, b double", [(1, None), (4, None)])
    actual = collect_quantiles(
        df, {"a": "a", "doubled": F.col("a") * 2, "b": "b"}, [0.5]
    )
    assert actual == {"a": {0.5: 2.5}, "doubled": {0.5: 5.0}, "b": {0.5: None}}


def test_rejects_probability_greater_than_one(table):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(table("x int", []), "x", {"p": 99})


def test_approximate_quantiles_stay_within_rank_error(spark):
    row_count = 200_000
    permuted_df = spark.range(row_count, numPartitions=8).select(
        (F.col("id") * 7919 % row_count).alias("x")
    )
    actual = approximate_quantiles(
        permuted_df, "x", PROBABILITIES, rank_error=0.001
    ).first()
    for name, probability in PROBABILITIES.items():
        assert actual[name] == pytest.approx(
            probability * row_count, abs=0.001 * row_count + 1
        )

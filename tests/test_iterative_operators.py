"""Test connected components, iterative trimming and least-squares effects against brute force."""

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from immolake.operators.components import connected_components
from immolake.operators.effects import fit_adjusted_effects
from immolake.operators.trimming import trim_outliers_iteratively
from tests import brute_force
from tests.compare import assert_same_rows


def test_connected_components_on_chain_star_and_random_graphs(table):
    rng = random.Random(5)
    chain_edges = [(f"c{n}", f"c{n + 1}") for n in range(300)]
    star_edges = [("hub", f"leaf{n}") for n in range(300)]
    random_edges = [
        (f"t{rng.randrange(200)}", f"t{rng.randrange(200)}") for _ in range(120)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *random_edges, ("loop", "loop")]

    members = defaultdict(list)
    for node, component in connected_components(
        table("a string, b string", edges)
    ).collect():
        members[component].append(node)

    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, brute_force.groups(edges))
    )
    assert all(component in nodes for component, nodes in members.items())


@pytest.mark.parametrize(
    "values_per_task", [1000, 20], ids=["in tasks", "across tasks"]
)
def test_iterative_trimming_matches_brute_force(table, values_per_task):
    rng = np.random.default_rng(2)
    groups = {
        "heavy tail": rng.lognormal(8, 1, 150).round(),
        "both tails": rng.standard_cauchy(100).round(2),
        "nearly constant": np.array([5.0] * 9 + [6.0]),
        None: np.array([1.0]),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = table("name string, x double", rows)

    result_df = trim_outliers_iteratively(
        df, "x", ["name"], values_per_task=values_per_task
    )

    expected = [
        (name, *brute_force.compute_trimmed_stats(values))
        for name, values in groups.items()
    ]
    assert_same_rows(result_df.collect(), expected)


def test_adjusted_effects_match_least_squares(table, any_size):
    rng = random.Random(4)
    cells = [
        (rng.choice("abcd"), rng.choice("xy"), rng.choice([1, 2])) for _ in range(600)
    ]
    rows = [
        (*cell, ord(cell[0]) * 0.3 + ord(cell[1]) + rng.gauss(0, 1)) for cell in cells
    ]
    df = table("city string, kind string, year int, y double", rows)

    result_df = fit_adjusted_effects(df, "y", "city", ["kind", "year"])

    assert {row.city: row.effect for row in result_df.collect()} == pytest.approx(
        brute_force.compute_centred_effects(rows), abs=1e-8
    )


def test_city_effects_are_identified_by_one_shared_type_among_2000(table):
    rng = random.Random(6)
    rows = [
        ("ab"[kind % 2], f"t{kind}", rng.gauss(9, 1)) for kind in [*range(2000)] * 2
    ]
    df = table("city string, kind string, y double", [*rows, ("b", "t0", 12.0)])
    effects = {
        row.city: row.effect
        for row in fit_adjusted_effects(df, "y", "city", ["kind"]).collect()
    }
    assert effects["b"] - effects["a"] == pytest.approx(
        12 - (rows[0][2] + rows[2000][2]) / 2, abs=1e-7
    )


def test_rank_deficient_fit_recovers_identifiable_differences(table):
    rows = [("a", "x", 1.0), ("b", "x", 3.0), ("island", "y", 50.0)]
    df = table("city string, kind string, y double", rows)
    effects = {
        row.city: row.effect
        for row in fit_adjusted_effects(df, "y", "city", ["kind"]).collect()
    }
    assert effects["b"] - effects["a"] == pytest.approx(2)
    assert sum(effects.values()) == pytest.approx(0, abs=1e-9)


def test_connected_components_cleans_up_intermediate_tables(spark, table):
    def count_scratch_tables():
        return len(list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/table-*")))

    initial_count = count_scratch_tables()
    connected_components(table("a int, b int", zip(range(40), range(1, 41))))
    assert count_scratch_tables() == initial_count + 1

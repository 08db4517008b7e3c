"""Test sketches against error bounds, iterative algorithms against brute force, and models on held-out rows."""

import math
import re
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from immolake.plans.duckdb_terms import (
    TYPE_FROM_TITLE,
    LISTINGS,
    expand_template,
    normalize_text_sql,
    parse_listings_sql,
)
from immolake.plans.estimation import classifiers, queries
from immolake.session import temporary_settings
from tests import brute_force
from tests.compare import assert_same_rows, fetch_rows
from tests.conftest import DATASET_VARIANTS

IS_POSITIVE_SQL = "isfinite(#) AND # > 0"
IS_KNOWN_TRANSACTION_SQL = "transaction IN ('vente', 'location')"


@pytest.fixture(params=DATASET_VARIANTS)
def any_dir(spark, request):
    fixture_name, settings = DATASET_VARIANTS[request.param]
    with temporary_settings(spark, settings):
        yield request.getfixturevalue(fixture_name)


def get_sorted_prices_by_group(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(float(row["prix"]))
    return {key: sorted(prices) for key, prices in groups.items()}


def assert_near_quantile(estimate, prices, probability):
    assert prices[0] <= estimate <= prices[-1]
    assert bisect_left(prices, estimate) <= (probability + 0.001) * len(prices) + 1
    assert bisect_right(prices, estimate) >= (probability - 0.001) * len(prices) - 1


def test_approx_quantiles_are_within_rank_error(spark, any_dir):
    rows = fetch_rows(any_dir, f"FROM {LISTINGS} WHERE prix IS NOT NULL")
    groups = get_sorted_prices_by_group(rows, "ville", "transaction")
    actual = queries.approx_price_quantiles(spark, any_dir).collect()
    assert {row[:2]: row.prices for row in actual} == {
        key: len(x) for key, x in groups.items()
    }
    for row in actual:
        for estimate, probability in zip(row[3:], (0.25, 0.5, 0.75, 0.99), strict=True):
            assert_near_quantile(estimate, groups[row[:2]], probability)


def test_approx_outlier_flags_match_reported_quartiles(spark, any_dir):
    priced_listings_sql = f"FROM {parse_listings_sql()} WHERE {IS_KNOWN_TRANSACTION_SQL} AND prix IS NOT NULL"
    groups = get_sorted_prices_by_group(
        fetch_rows(any_dir, priced_listings_sql), "transaction"
    )
    actual = queries.approx_price_outliers(spark, any_dir).collect()
    assert get_sorted_prices_by_group(actual, "transaction") == groups
    for (transaction,), prices in groups.items():
        [(q1, q3)] = {
            (row.q1, row.q3) for row in actual if row.transaction == transaction
        }
        assert_near_quantile(q1, prices, 0.25)
        assert_near_quantile(q3, prices, 0.75)
    for _, _, price, q1, q3, is_outlier in actual:
        assert is_outlier != (q1 - 1.5 * (q3 - q1) <= price <= q3 + 1.5 * (q3 - q1))


def test_approx_distinct_counts_are_close_to_exact_counts(spark, any_dir):
    period_counts_sql = expand_template(
        """SELECT '#' AS grain, date_trunc(nullif('#', 'all'), loaded_at)::DATE AS start,
            count(*) AS n, count(DISTINCT annonce_id) AS ids FROM stg_annonces GROUP BY start""",
        "day, month, year, all",
        " UNION ALL ",
    )
    exact_counts = {
        (row["grain"], row["start"], row["n"]): row["ids"]
        for row in fetch_rows(any_dir, period_counts_sql)
    }
    actual = queries.approx_distinct_listings(spark, any_dir).collect()
    assert {row[:3]: row[3] for row in actual} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_iterative_outlier_trimming_matches_brute_force_per_segment(spark, any_dir):
    rows = fetch_rows(
        any_dir, f"FROM annonces_clean WHERE {expand_template(IS_POSITIVE_SQL, 'prix')}"
    )
    groups = get_sorted_prices_by_group(rows, "ville", "transaction")
    expected = [
        (*key, *brute_force.compute_trimmed_stats(prices))
        for key, prices in groups.items()
    ]
    assert_same_rows(
        queries.repeated_outlier_trimming(spark, any_dir).collect(), expected
    )


def test_reposts_are_grouped_transitively_by_description(spark, any_dir):
    description_columns_sql = expand_template(
        f"{normalize_text_sql('#')} AS #",
        "titre, ville, quartier, surface, annee_construction",
    )
    rows = fetch_rows(
        any_dir,
        f"SELECT annonce_id, {description_columns_sql} FROM stg_annonces WHERE annonce_id NOTNULL",
    )
    edges = [
        (listing_id, tuple(description))
        for listing_id, *description in map(dict.values, rows)
    ]
    components = brute_force.groups(
        edge if all(edge[1]) else edge[:1] for edge in edges
    )
    id_groups = [
        {node for node in group if isinstance(node, str)} for group in components
    ]
    expected = [
        (listing_id, min(group), len(group))
        for group in id_groups
        for listing_id in group
    ]
    assert_same_rows(queries.relisting_groups(spark, any_dir).collect(), expected)


def test_city_index_matches_least_squares_solution(spark, any_dir):
    sales_sql = f"""
        SELECT ville, type_bien, year(date_publication) AS published, ln(prix_par_m2) AS y
        FROM annonces_clean WHERE transaction = 'vente' AND NOT is_anomaly
            AND {expand_template(IS_POSITIVE_SQL, "prix_par_m2")}
            AND ville || type_bien || date_publication IS NOT NULL"""
    rows = [tuple(row.values()) for row in fetch_rows(any_dir, sales_sql)]
    effects = brute_force.compute_centred_effects(rows) if rows else {}
    counts = Counter(row[0] for row in rows)
    expected = [
        (city, counts[city], math.exp(effect)) for city, effect in effects.items()
    ]
    assert_same_rows(
        queries.mix_adjusted_city_index(spark, any_dir).collect(), expected
    )


def test_predicts_sale_probability_for_every_row(spark, any_dir):
    labels_sql = f"SELECT row_id, if({IS_KNOWN_TRANSACTION_SQL}, transaction, NULL) FROM {parse_listings_sql()}"
    predictions = queries.learned_transaction(spark, any_dir).collect()
    assert_same_rows(
        (row[:2] for row in predictions),
        map(dict.values, fetch_rows(any_dir, labels_sql)),
    )
    for row in predictions:
        assert 0 <= row.sale_probability <= 1
        assert row.predicted == ("vente" if row.sale_probability >= 0.5 else "location")


def test_predicts_known_property_type_for_every_row(spark, any_dir):
    labels_sql = f"SELECT row_id, nullif(type_bien, ''), {TYPE_FROM_TITLE} FROM {parse_listings_sql()}"
    predictions = queries.learned_property_type(spark, any_dir).collect()
    assert_same_rows(
        (row[:3] for row in predictions),
        map(dict.values, fetch_rows(any_dir, labels_sql)),
    )
    assert {row.predicted for row in predictions} <= {
        row.label for row in predictions
    } - {None}


def test_predicts_fair_price_for_every_valid_listing(spark, any_dir):
    valid_listings_sql = f"""
        SELECT row_id, transaction, prix FROM annonces_clean WHERE NOT is_anomaly
            AND {IS_KNOWN_TRANSACTION_SQL} AND {expand_template(IS_POSITIVE_SQL, "prix, surface", " AND ")}"""
    predictions = queries.learned_fair_price(spark, any_dir).collect()
    assert_same_rows(
        (row[:3] for row in predictions),
        map(dict.values, fetch_rows(any_dir, valid_listings_sql)),
    )
    for row in predictions:
        assert (
            0 < row.fair_prix < math.inf and row.price_ratio == row.prix / row.fair_prix
        )


def test_transaction_classifier_beats_majority_class_baseline(spark, larger_data_dir):
    rows = (
        queries.learned_transaction(spark, larger_data_dir)
        .dropna(subset="label")
        .collect()
    )
    minority_count = min(Counter(row.label for row in rows).values())
    assert sum(row.predicted != row.label for row in rows) <= minority_count / 4


def test_property_type_classifier_beats_title_keyword_baseline(spark, larger_data_dir):
    rows = (
        queries.learned_property_type(spark, larger_data_dir)
        .dropna(subset="label")
        .collect()
    )
    keyword_errors = sum(row.keyword_type != row.label for row in rows)
    assert sum(row.predicted != row.label for row in rows) <= 0.6 * keyword_errors


def test_property_type_classifier_handles_hundreds_of_classes(spark, folder_of):
    rows = [
        {
            "row_id": n,
            "type_bien": f"type{n % 400}",
            "titre": f"Beau type{n % 400} à vendre",
        }
        for n in range(8000)
    ]
    predictions = queries.learned_property_type(
        spark, folder_of(stg_annonces=rows)
    ).collect()
    assert len(predictions) == 8000 and all(
        row.predicted == row.label for row in predictions
    )


@pytest.mark.parametrize(
    "query", [queries.learned_property_type, queries.learned_transaction]
)
def test_rows_per_scoring_task_are_bounded(
    spark, folder_of, any_size, monkeypatch, capsys, query
):
    monkeypatch.setattr(classifiers, "_ROWS_PER_TASK", 100, raising=False)
    templates = [
        {"type_bien": "villa", "transaction": "vente", "titre": "Villa à vendre"},
        {"type_bien": "bureau", "transaction": "location", "titre": "Bureau à louer"},
    ]
    rows = [{**templates[n % 2], "row_id": n} for n in range(3000)]

    scored_df = query(spark, folder_of(stg_annonces=rows))
    scored_df.explain()
    predictions = scored_df.withColumn("task", F.spark_partition_id()).collect()

    assert len(predictions) == 3000 and all(
        row.predicted == row.label for row in predictions
    )
    assert max(Counter(row.task for row in predictions).values()) < 150
    assert not re.findall(
        r"hashpartitioning\(row_id.*ENSURE_REQUIREMENTS", capsys.readouterr().out
    )


def test_fair_price_model_beats_median_baseline(spark, larger_data_dir):
    rows = queries.learned_fair_price(spark, larger_data_dir).collect()
    groups = get_sorted_prices_by_group(rows, "transaction")
    medians = {
        transaction: statistics.median(prices)
        for (transaction,), prices in groups.items()
    }
    baseline_error = statistics.median(
        abs(math.log(row.prix / medians[row.transaction])) for row in rows
    )
    assert (
        statistics.median(abs(math.log(row.price_ratio)) for row in rows)
        <= 0.6 * baseline_error
    )


def test_reposts_of_scored_listing_do_not_leak_into_training_data(spark, folder_of):
    def build_rows(defaults, repost_overrides):
        unique_listings = [{**defaults, "annonce_id": str(i)} for i in range(30)]
        reposts = [{**defaults, **repost_overrides, "annonce_id": "reposted"}] * 30
        return [{**row, "row_id": i} for i, row in enumerate(unique_listings + reposts)]

    sale = {
        "transaction": "vente",
        "is_anomaly": False,
        "surface": 50.0,
        "prix": 1000.0,
    }
    dataset_dir = folder_of(
        stg_annonces=build_rows(
            {"type_bien": "villa"}, {"type_bien": "riad", "titre": "riad"}
        ),
        annonces_clean=build_rows(sale, {"ville": "ifrane", "prix": 9e6}),
    )
    type_predictions = (
        queries.learned_property_type(spark, dataset_dir)
        .filter("label = 'riad'")
        .collect()
    )
    assert {row.predicted for row in type_predictions} == {"villa"}
    price_predictions = (
        queries.learned_fair_price(spark, dataset_dir).filter("prix = 9e6").collect()
    )
    assert [row.fair_prix for row in price_predictions] == pytest.approx([1000] * 30)

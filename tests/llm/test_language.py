"""Test language identification on held-out texts."""

from random import Random

import numpy as np

from immolake.llm.language import fit_language_model, identify_languages
from tests.llm import prose

LABELLED_SCHEMA = "lang string, text string"


def generate_samples(seed, samples_per_language, labels):
    rng = Random(seed)
    return [
        (label, prose.text(rng, rng.choice([3, 20, 200]), language))
        for language, label in labels.items()
        for _ in range(samples_per_language)
    ]


def test_language_with_two_scripts_gets_multiple_centroids(frame):
    labels = {"north": "both", "east": "both", "south": "other"}
    model = fit_language_model(frame(LABELLED_SCHEMA, generate_samples(0, 100, labels)))
    predictions = identify_languages(
        frame(LABELLED_SCHEMA, generate_samples(1, 50, labels)), model
    ).collect()

    assert model.languages.count("both") > 1
    assert all(row.lang_pred == row.lang and not row.rejected for row in predictions)
    assert min(row.score for row in predictions if len(row.text) > 500) > 0.8


def test_rejects_unknown_languages_and_handles_edge_cases(frame):
    rng = Random(2)
    rows = generate_samples(2, 60, {"north": "north", "south": "south"})
    rows += [(None, "lami cora"), ("north", None), ("digits", "123"), *rows[:1] * 300]
    model = fit_language_model(frame(LABELLED_SCHEMA, rows))
    texts = {
        "foreign": prose.text(rng, 50, "east"),
        "late": prose.text(rng, 20, "south") + " " + prose.text(rng, 200_000, "north"),
        "null": None,
        "empty": "",
        "no letter": "12 + 3 = 15 😀",
    }
    results = (
        identify_languages(frame(LABELLED_SCHEMA, texts.items()), model)
        .drop("text")
        .collect()
    )
    predictions = {row.lang: row[1:] for row in results}

    assert set(model.languages) == {"north", "south"}
    assert (
        predictions["null"]
        == predictions["empty"]
        == predictions["no letter"]
        == ("und", 0, True)
    )
    assert predictions["foreign"][0] in model.languages and predictions["foreign"][2]
    assert predictions["late"][::2] == ("north", False)


def test_model_is_independent_of_row_order(frame, any_size):
    rows = generate_samples(3, 150, {"north": "north", "south": "south"})
    model, reversed_model = (
        fit_language_model(frame(LABELLED_SCHEMA, x), sample_rows=60)
        for x in (rows, rows[::-1])
    )
    assert np.array_equal(model.centroids, reversed_model.centroids)


def test_ties_break_alphabetically_and_empty_model_rejects_nothing(frame):
    tied_model = fit_language_model(
        frame(LABELLED_SCHEMA, [("b", "same words"), ("a", "same words")])
    )
    assert tied_model.predict("same", 0.6)[::2] == ("a", False)
    assert fit_language_model(frame(LABELLED_SCHEMA, [(None, "words")])).predict(
        "x", 0.6
    ) == ("und", 0, False)

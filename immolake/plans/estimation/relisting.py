"""Entity resolution for listing ids that refer to the same property."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.functions.columns import all_of
from immolake.functions.text import fingerprint, normalize_text
from immolake.operators.components import connected_components
from immolake.operators.joins import lookup
from immolake.sources.scratch import materialize
from immolake.sources.sizing import materialize_for_join

MATCH_COLUMNS = ("titre", "ville", "quartier", "surface", "annee_construction")


def group_reposts(raw: DataFrame) -> DataFrame:
    """Return each listing id with its group id (the smallest member id) and group size.

    Groups are connected components of ids that share a match key, the fingerprint of fully
    populated ``MATCH_COLUMNS``. Each id is linked only to the smallest id for that key, so a key
    shared by n ids produces n - 1 edges rather than n^2.
    """
    is_complete = all_of(F.col(name) != "" for name in MATCH_COLUMNS)
    match_keys = materialize(
        raw.dropna(subset="annonce_id")
        .withColumns({name: normalize_text(name) for name in MATCH_COLUMNS})
        .select(
            "annonce_id",
            F.when(is_complete, fingerprint(*MATCH_COLUMNS)).alias("description"),
        )
        .distinct()
    )
    shared_keys = materialize_for_join(
        match_keys.groupBy("description")
        .agg(F.min("annonce_id").alias("first_id"), F.count("*").alias("ids"))
        .filter("ids > 1")
    )
    matches = lookup(
        match_keys, shared_keys, ["description"], "inner", spread_by="annonce_id"
    )
    edges = matches.filter("annonce_id != first_id").select("annonce_id", "first_id")
    members = connected_components(edges).withColumnRenamed("node", "annonce_id")
    groups = members.groupBy("component").agg(
        F.min("annonce_id").alias("group_id"), F.count("*").alias("group_size")
    )
    assignments = lookup(
        members, materialize_for_join(groups), ["component"], spread_by="annonce_id"
    )
    return (
        match_keys.select("annonce_id")
        .distinct()
        .join(assignments, "annonce_id", "left")
        .selectExpr(
            "annonce_id",
            "coalesce(group_id, annonce_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )

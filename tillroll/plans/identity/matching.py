"""Rule-based identity resolution on ``dim_customer``. One shared email or placeholder name may cover a third of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, struct

from tillroll.functions.personal import full_name
from tillroll.operators.components import connected_components
from tillroll.operators.near_text import match_within_one_edit
from tillroll.operators.sizing import prepare_for_skew_join
from tillroll.sources.tables import materialize


def find_suspect_emails(customers: DataFrame) -> DataFrame:
    """Find emails used with multiple names, or by multiple records at the same venue."""
    value_counts = (
        customers.filter("email IS NOT NULL")
        .withColumn("name", full_name())
        .selectExpr(
            "email", "stack(2, true, venue_key, false, name) AS (is_venue, value)"
        )
        .groupBy("email", "is_venue", "value")
        .count()
    )
    is_name = "NOT is_venue AND value IS NOT NULL"
    return (
        value_counts.groupBy("email")
        .agg(
            expr("sum(count) FILTER (WHERE is_venue) AS records"),
            expr("count_if(is_venue) AS venues"),
            expr(f"count_if({is_name}) AS names"),
            expr("max(count) FILTER (WHERE is_venue) AS most_at_one_venue"),
            expr(
                f"min_by(value, struct(-count, value)) FILTER (WHERE {is_name}) AS top_name"
            ),
        )
        .filter("names > 1 OR most_at_one_venue > 1")
    )


def match_by_name(customers: DataFrame) -> DataFrame:
    """Fuzzy match each record without an email to the known person at its venue with the closest name, if unique."""
    with_name = customers.withColumn("name", full_name())
    unresolved = with_name.filter("email IS NULL")
    candidates = materialize(
        _count_people_by_name(
            with_name.filter("email IS NOT NULL AND name IS NOT NULL")
        )
    )
    match_keys = ["venue_key", "name"]
    best_matches = (
        match_within_one_edit(unresolved, candidates, ["venue_key"], "name")
        .join(candidates.withColumnRenamed("name", "match"), ["venue_key", "match"])
        .select(*match_keys, "distance", "people", "person_key")
        .distinct()
        .groupBy(*match_keys, "distance")
        .agg(F.sum("people").alias("people"), F.min("person_key").alias("person_key"))
        .groupBy(*match_keys)
        .agg(F.min(struct("distance", "people", "person_key")).alias("nearest"))
    )
    return unresolved.join(
        prepare_for_skew_join(best_matches), match_keys, "left"
    ).selectExpr(
        "customer_key",
        "venue_key",
        "CASE WHEN nearest IS NULL THEN 'none' WHEN nearest.people = 1 THEN 'matched' ELSE 'ambiguous' END AS status",
        "nearest.distance",
        "coalesce(nearest.people, 0) AS candidate_people",
        "if(nearest.people = 1, nearest.person_key, NULL) AS matched_person_key",
    )


def _count_people_by_name(resolved_customers: DataFrame) -> DataFrame:
    """Return the number of ``people`` and the minimum ``person_key`` for each venue and name.

    People with a single name at a venue are aggregated to one row per name, which limits fuzzy join fan-out on
    common names. People with multiple names keep separate rows so that they are not double-counted.
    """
    person_names = materialize(
        resolved_customers.select("venue_key", "name", "person_key").distinct()
    )
    multi_name_people = (
        person_names.groupBy("venue_key", "person_key").count().filter("count > 1")
    )
    return (
        person_names.join(
            prepare_for_skew_join(multi_name_people),
            ["venue_key", "person_key"],
            "left",
        )
        .groupBy(
            "venue_key", "name", expr("if(count > 1, person_key, NULL) AS individual")
        )
        .agg(count("*").alias("people"), F.min("person_key").alias("person_key"))
        .drop("individual")
    )


def cluster_customers(customers: DataFrame) -> DataFrame:
    """Cluster records that are transitively linked by a shared email or a shared name at the same venue.

    Records with the same email already share a ``person_key``, so people are the graph nodes. People sharing a name at
    a venue each get an edge to the group's minimum key, which yields the same components as linking every pair.
    """
    records = materialize(
        customers.select(
            "customer_key", "person_key", "venue_key", full_name().alias("name")
        )
    )
    match_keys = ["venue_key", "name"]
    hubs = (
        records.filter("name IS NOT NULL")
        .groupBy(*match_keys)
        .agg(F.min("person_key").alias("hub"), F.max("person_key").alias("last"))
        .filter("hub <> last")
    )
    edges = (
        records.join(prepare_for_skew_join(hubs), match_keys)
        .filter("person_key <> hub")
        .select("person_key", "hub")
        .distinct()
    )
    components = connected_components(edges).withColumnRenamed("node", "person_key")
    members = materialize(
        records.join(components, "person_key", "left").selectExpr(
            "customer_key", "person_key", "coalesce(component, person_key) AS component"
        )
    )
    cluster_stats = members.groupBy("component").agg(
        F.min("customer_key").alias("cluster_key"),
        count("*").alias("cluster_records"),
        count_distinct("person_key").alias("cluster_people"),
    )
    return members.join(prepare_for_skew_join(cluster_stats), "component").drop(
        "component"
    )

"""Link customer records without an email to known people across all venues and both platforms.

Candidates are generated by blocking on name (within an edit distance of one), either alone or combined with country,
venue or booking habits. Only small blocks produce candidates, so common names are resolved by their narrower blocks and
pair counts stay bounded. All name matches are still counted, and an unlinked record with several is ``ambiguous``.

Records with an email go through the same process, leave-one-out, to provide training data. A classifier uses name,
location and booking habit features to predict whether a candidate has the same email. This is positive-unlabeled
learning: a matching email confirms a link, but a different one doesn't rule it out, since people have several. Scores
are therefore calibrated into match probabilities by dividing by the mean score of confirmed links that have no
competing candidate (Elkan and Noto, KDD 2008).
"""

from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    isnotnull,
    least,
    lit,
    lower,
    row_number,
    size,
    struct,
)

from tillroll.functions.keys import pack_keys, unpack_keys
from tillroll.functions.personal import full_name
from tillroll.operators.near_text import match_within_one_edit
from tillroll.operators.ordered import find_hot_keys
from tillroll.operators.sizing import prepare_for_skew_join
from tillroll.plans.models.training import (
    PROBABILITY_DECIMALS,
    fit_classifier,
    with_probability,
)
from tillroll.session import temporary_settings
from tillroll.sources.tables import materialize

# An email used with more surnames than this is treated as shared (e.g. by a front desk or an agency).
MAX_SURNAMES = 5
# Blocks with more people than this are not selective enough to produce candidates.
MAX_BLOCK_SIZE = 4

_HABIT_FEATURES = {
    "hour": "hour(activity_start_local) / 3",
    "party": "log2(greatest(party_size, 1))",
    "lead": "log2(1 + greatest(lead_time_days, 0)) / 2",
}
# Bucket the mean habits on two offset grids, so values near a cell boundary in one fall well inside a cell of the other.
_HABIT_GRID_CELLS = [
    f"concat('habits {shift}', {', '.join(f'space(1), floor({habit} / bookings + {shift})' for habit in _HABIT_FEATURES)})"
    for shift in (0, 0.5)
]
_BLOCKING_KEYS = {
    "anywhere": ["''"],
    "in_country": ["concat('country ', country)"],
    "at_venue": ["hex(venue_key)"],
    "by_habits": [
        *_HABIT_GRID_CELLS,
        *(f"concat({cell}, ' ', country)" for cell in _HABIT_GRID_CELLS),
    ],
}
_EXPLODE_BLOCKS_SQL = f"explode(array_compact(array({', '.join(chain(*_BLOCKING_KEYS.values()))}))) AS block"
_FEATURES = {
    "is_exact": "1 - distance",
    **{
        f"{flag}_{block_type}": f"int({flag}_{block_type})"
        for block_type in _BLOCKING_KEYS
        for flag in ("met", "alone")
    },
    "has_rivals": "int(candidates > 1)",
    "behind_rival": "coalesce(round(least(habit_gap - nearest_gap, 3)), 0)",
    "surname_doublings": "round(log2(surname_records))",
    "record_doublings": "round(log2(all_records - int(candidate = person_key)))",
    "lacks_habits": "int(hour_gap IS NULL)",
    **{f"{habit}_gap": f"coalesce(round({habit}_gap), 0)" for habit in _HABIT_FEATURES},
}
_L2_PENALTY = 4.0

_KEYS = ("customer_key", "venue_key", "person_key")
_RECORDS_PER_TASK = 50_000
_COPARTITION_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def build_customer_profiles(
    customers: DataFrame, bookings: DataFrame, venues: DataFrame
) -> DataFrame:
    """Return each customer record with its name, country and habit features summed over its ``bookings``."""
    habit_sums = (
        F.expr(f"sum(CAST({expr} AS decimal(8,3))) AS {name}")
        for name, expr in _HABIT_FEATURES.items()
    )
    timed_bookings = pack_keys(
        bookings.filter("activity_start_local IS NOT NULL"), "customer_key"
    )
    habits = timed_bookings.groupBy("customer_key").agg(
        count("*").alias("bookings"), *habit_sums
    )
    customer_names = customers.select(
        *("customer_key", "platform", "venue_key", "person_key"),
        isnotnull("email").alias("has_email"),
        full_name().alias("name"),
        lower("last_name").alias("surname"),
    )
    profiles = unpack_keys(
        pack_keys(customer_names, *_KEYS).join(habits, "customer_key", "left"), *_KEYS
    )
    return profiles.join(venues.select("venue_key", "country"), "venue_key", "left")


def find_name_variants(records: DataFrame) -> DataFrame:
    """Pair each ``name`` with every known person's name (``match``) within an edit distance of one."""
    known_names = records.filter("has_email").selectExpr("name AS match").distinct()
    # Use an inner join: Spark would push a semi-join down into one side of the fuzzy match and then shuffle both.
    return (
        match_within_one_edit(records, records, [], "name")
        .join(known_names, "match")
        .select("name", "match", "distance")
    )


def build_candidate_links(
    records: DataFrame,
    name_variants: DataFrame,
    max_surnames: int = MAX_SURNAMES,
    max_block_size: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Materialize features per record and ``candidate``. For records with an email, ``label`` marks an email match."""
    records = pack_keys(records, *_KEYS)
    named_records = records.filter("name IS NOT NULL")
    people = materialize(_aggregate_known_people(records, max_surnames))
    surname_counts = prepare_for_skew_join(
        named_records.groupBy("surname").agg(count("*").alias("surname_records"))
    )
    shared_email_keys = prepare_for_skew_join(
        people.filter("is_shared").selectExpr("candidate AS person_key")
    )
    eligible = named_records.join(shared_email_keys, "person_key", "left_anti")
    known_records, query_records = eligible.filter("has_email").withColumnRenamed(
        "name", "match"
    ), eligible.join(name_variants, "name")
    if find_hot_keys(named_records, ["name"]) is None:
        # Partitioning by name co-locates its blocks, so a record is shuffled once instead of once per block.
        num_partitions = max(
            records.sparkSession.sparkContext.defaultParallelism,
            records.count() // _RECORDS_PER_TASK,
        )
        known_records, query_records = (
            df.repartition(num_partitions, "match")
            for df in (known_records, query_records)
        )
        blocks = _build_small_blocks(known_records, max_block_size + 1).hint("merge")
    else:
        blocks = materialize(_build_small_blocks(known_records, max_block_size + 1))

    def leave_one_out_sql(column: str) -> str:
        return f"double(all_{column} - if(candidate = person_key, coalesce({column}, 0), 0))"

    customer_window = Window.partitionBy("customer_key")
    habit_gaps = {
        f"{habit}_gap": F.expr(
            f"abs(double({habit}) / bookings - try_divide({leave_one_out_sql(habit)}, {leave_one_out_sql('bookings')}))"
        )
        for habit in _HABIT_FEATURES
    }
    links = (
        _generate_candidates(query_records, blocks, max_block_size)
        .join(people, "candidate")
        .join(surname_counts, "surname")
        .withColumns(habit_gaps)
        .withColumn("habit_gap", F.expr(" + ".join(habit_gaps)))
        .withColumns(
            {
                "candidates": count("*").over(customer_window),
                "nearest_gap": F.min("habit_gap").over(customer_window),
            }
        )
        .selectExpr(
            "customer_key",
            "candidate",
            "if(has_email, int(candidate = person_key), NULL) AS label",
            *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
        )
    )
    with temporary_settings(records.sparkSession, _COPARTITION_JOIN_SETTINGS):
        return materialize(unpack_keys(links, "customer_key", "candidate"))


def _aggregate_known_people(records: DataFrame, max_surnames: int) -> DataFrame:
    return (
        records.filter("has_email")
        .groupBy(col("person_key").alias("candidate"))
        .agg(
            (count_distinct("surname") > max_surnames).alias("is_shared"),
            count("*").alias("all_records"),
            *(
                F.sum(name).alias(f"all_{name}")
                for name in ("bookings", *_HABIT_FEATURES)
            ),
        )
    )


def _build_small_blocks(known_records: DataFrame, limit: int) -> DataFrame:
    """Collect people and their record counts as ``bearers`` per name and block, for blocks of up to ``limit`` people."""
    # Spark applies the rank filter before the shuffle, so a common name never sends all its people to one task.
    rank = row_number().over(Window.partitionBy("match", "block").orderBy("person_key"))
    return (
        known_records.selectExpr("match", "person_key", _EXPLODE_BLOCKS_SQL)
        .groupBy("match", "block", "person_key")
        .count()
        .withColumn("rank", rank)
        .filter(col("rank") <= limit + 1)
        .groupBy("match", "block")
        .agg(collect_list(struct("person_key", "count")).alias("bearers"))
        .filter(size("bearers") <= limit)
    )


def _generate_candidates(
    query_records: DataFrame, blocks: DataFrame, max_block_size: int
) -> DataFrame:
    """Return one row per record and candidate, flagging the block types where they matched and matched uniquely."""
    exclude_self_sql = "filter(bearers, bearer -> bearer.count > int(distance = 0 AND bearer.person_key = person_key))"
    match_flags = [
        F.expr(
            f"bool_or(block IN ({', '.join(block_keys)}) AND {condition}) IS TRUE AS {flag}_{block_type}"
        )
        for block_type, block_keys in _BLOCKING_KEYS.items()
        for flag, condition in {"met": "true", "alone": "size(others) = 1"}.items()
    ]
    return (
        query_records.selectExpr("*", _EXPLODE_BLOCKS_SQL)
        .join(blocks, ["match", "block"])
        .selectExpr("*", f"{exclude_self_sql} AS others")
        .filter(size("others") <= max_block_size)
        .selectExpr("*", "explode(others.person_key) AS candidate")
        .groupBy(*query_records.drop("match", "distance").columns, "candidate")
        .agg(F.min("distance").alias("distance"), *match_flags)
    )


def _count_name_matches(records: DataFrame, name_variants: DataFrame) -> DataFrame:
    """For each ``name`` on a record without an email, count the known people whose name is within one edit."""
    known_names = (
        pack_keys(records, "person_key")
        .filter("has_email")
        .selectExpr("name AS match", "person_key")
    )
    query_names = name_variants.join(
        records.filter("NOT has_email"), "name", "left_semi"
    )
    return (
        query_names.join(known_names, "match")
        .groupBy("name")
        .agg(count_distinct("person_key").alias("namesakes"))
    )


def link_records(
    records: DataFrame, name_variants: DataFrame, links: DataFrame, threshold: float
) -> DataFrame:
    """Return the records without an email, marked ``linked`` if exactly one candidate reaches ``threshold``.

    Otherwise the status depends on ``candidate_people``, the number of known people with a matching name: ``none`` for
    zero, ``uncertain`` for one and ``ambiguous`` for several.
    """
    model = fit_classifier(
        links.filter("label IS NOT NULL"), list(_FEATURES), (), _L2_PENALTY
    )
    scored = with_probability(model, links, "score")
    mean_positive_score = (
        scored.filter("label = 1 AND has_rivals = 0")
        .select(coalesce(avg("score"), lit(1)))
        .scalar()
    )
    probability = F.round(
        least(col("score") / mean_positive_score, lit(1)), PROBABILITY_DECIMALS
    )
    best_candidates = (
        scored.filter("label IS NULL")
        .withColumn("link_probability", probability)
        .groupBy("customer_key")
        .agg(
            count_if(col("link_probability") >= threshold).alias("convincing"),
            F.max(struct("link_probability", "candidate")).alias("best"),
        )
    )
    return (
        records.filter("NOT has_email")
        .join(materialize(_count_name_matches(records, name_variants)), "name", "left")
        .join(best_candidates, "customer_key", "left")
        .selectExpr(
            "customer_key",
            "platform",
            "venue_key",
            """CASE WHEN convincing = 1 THEN 'linked'
                    WHEN namesakes > 1 THEN 'ambiguous'
                    WHEN namesakes = 1 THEN 'uncertain'
                    ELSE 'none' END AS status""",
            "coalesce(namesakes, 0) AS candidate_people",
            "best.link_probability",
            "if(convincing = 1, best.candidate, NULL) AS linked_person_key",
        )
    )

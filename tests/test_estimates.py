"""Test sketches against exact counts and models against held-out ground truth."""

from datetime import date, datetime, timedelta
from random import Random
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest

from tests.support import hash_key, row, run_sql, make_valid_tables, values, write_feeds
from tillroll.plans.models import queries as models
from tillroll.plans.sketches import queries as sketches
from tillroll.plans.sketches.summaries import PEOPLE_GRAINS
from tillroll.statements import statement


@pytest.fixture(scope="module")
def sample(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="module")
def large_sample(sample_root) -> str:
    return str(sample_root / "sf0.1")


def exact(query_name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(statement(query_name), data_dir).to_pandas()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("data", ["large_sample", "messy_dir"])
def test_approx_people_counts_are_within_tolerance_at_every_grain(spark, request, data):
    data_dir = request.getfixturevalue(data)
    estimates = sketches.approx_people_counts(spark, data_dir).toPandas()
    bookings = exact("reported_bookings", data_dir).dropna(subset="person_key")
    bookings["month"] = bookings.activity_date_local.astype(str).str[:7]
    for grain, columns in PEOPLE_GRAINS.items():
        expected = (
            bookings.assign(grain=grain)
            .groupby(["grain", *columns])
            .person_key.agg(["size", "nunique"])
        )
        actual = (
            estimates[estimates.grain == grain]
            .set_index(["grain", *columns])
            .sort_index()
        )
        assert actual.bookings.to_dict() == expected["size"].to_dict()
        assert (
            (actual.approx_people - expected["nunique"]).abs()
            <= np.maximum(2, 0.05 * expected["nunique"])
        ).all()


@pytest.mark.parametrize("data", ["large_sample", "messy_dir"])
def test_approx_lead_time_quantiles_are_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    bookings = exact("reported_bookings", data_dir)
    lead_times = bookings.activity_start_utc - bookings.booked_at_utc
    lead_times_by_venue = (
        lead_times.dt.total_seconds().dropna().groupby(bookings.venue_key)
    )
    estimates = sketches.approx_lead_time_quantiles(spark, data_dir).collect()
    assert {
        venue.venue_key: venue.bookings for venue in estimates
    } == lead_times_by_venue.size().to_dict()
    for venue in estimates:
        venue_lead_times = lead_times_by_venue.get_group(venue.venue_key)
        for percentile in (50, 90, 99):
            estimate = venue[f"p{percentile}_seconds"]
            rank = percentile / 100 * len(venue_lead_times)
            tolerance = 0.005 * len(venue_lead_times) + 1
            assert estimate in venue_lead_times.values
            assert (
                (venue_lead_times < estimate).sum() + 1 - tolerance
                <= rank
                <= (venue_lead_times <= estimate).sum() + tolerance
            )


def test_cancellation_model_meets_lead_time_baseline_auc_and_is_deterministic(
    spark, sample, tmp_path
):
    scored_df = models.cancellation_risk_model(spark, sample, output_dir=str(tmp_path))
    bookings = exact("fct_booking", sample).dropna(
        subset=["is_cancelled", "activity_date_local"]
    )
    held_out = scored_df.toPandas().merge(bookings[["booking_key", "lead_time_days"]])
    training_bookings = bookings[bookings.activity_date_local < date(2025, 10, 1)]

    assert held_out.activity_date_local.min() >= date(2025, 10, 1)
    baseline_auc = compute_roc_auc(
        held_out.lead_time_days.fillna(0), held_out.is_cancelled
    )
    assert (
        compute_roc_auc(held_out.cancel_probability, held_out.is_cancelled)
        >= baseline_auc
    )
    assert held_out.cancel_probability.mean() == pytest.approx(
        training_bookings.is_cancelled.mean(), abs=0.01
    )
    assert (tmp_path / "cancellation_model/metadata").exists()
    assert values(models.cancellation_risk_model(spark, sample)) == values(scored_df)


def test_scores_bookings_with_missing_features_and_no_training_data(spark, tmp_path):
    incomplete_ticket = row(
        "tickets",
        session_local="2025-11-01 10:00:00",
        opened_local=None,
        head_count=None,
    )
    data_dir = write_feeds(
        tmp_path, {"sites": [row("sites")], "tickets": [incomplete_ticket]}
    )
    [probability] = values(
        models.cancellation_risk_model(spark, data_dir), "cancel_probability"
    )
    assert 0 < probability < 1


def test_forecast_outperforms_recent_venue_mean_baseline(spark, large_sample):
    forecasts = models.venue_demand_forecast(spark, large_sample).toPandas()
    bookings = exact("reported_bookings", large_sample).query("is_cancelled == False")
    recent_bookings = bookings[
        bookings.activity_date_local.between(date(2025, 10, 6), date(2025, 11, 30))
    ]
    baseline = forecasts.venue_key.map(
        recent_bookings.groupby("venue_key").size() / 56
    ).fillna(0)
    assert (forecasts.forecast >= 0).all() and (
        forecasts.groupby("venue_key").size() == 28
    ).all()
    assert (
        forecasts.actual.sum()
        == bookings.activity_date_local.between(
            date(2025, 12, 1), date(2025, 12, 28)
        ).sum()
    )
    assert np.mean((forecasts.forecast - forecasts.actual) ** 2) < 0.8 * np.mean(
        (baseline - forecasts.actual) ** 2
    )


def test_future_bookings_do_not_leak_into_forecast(spark, tmp_path):
    def run_forecast(scenario: str, num_future_bookings: int) -> list:
        saturdays = [
            datetime(2025, 9, 6, 10) + timedelta(weeks=week) for week in range(13)
        ] * 10
        sessions = saturdays + [datetime(2025, 12, 2, 10)] * num_future_bookings
        tickets = [
            row("tickets", ticket_no=i, session_local=str(start))
            for i, start in enumerate(sessions)
        ]
        data_dir = write_feeds(
            tmp_path / scenario,
            make_valid_tables(tickets=tickets, reservation_versions=[]),
        )
        return [
            prediction
            for _, prediction in values(
                models.venue_demand_forecast(spark, data_dir, days=7),
                "forecast_date",
                "forecast",
            )
        ]

    baseline_forecast = run_forecast("quiet", num_future_bookings=0)
    assert run_forecast("busy", num_future_bookings=50) == baseline_forecast
    assert max(baseline_forecast) == baseline_forecast[5]


def test_segments_explain_most_variance_and_are_deterministic(spark, sample, tmp_path):
    segments_df = models.customer_segments(spark, sample, output_dir=str(tmp_path))
    people = segments_df.toPandas()
    spend = people.net_takings_usd.astype(float).clip(lower=0)
    features = pd.concat(
        [people.recency_days, np.log1p(people.bookings), np.log1p(spend)], axis=1
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(people.segment).transform("mean")

    booking_counts = exact("reported_bookings", sample).groupby("person_key").size()
    centroids_df = spark.read.parquet(str(tmp_path / "segment_centres"))
    assert people.set_index("person_key").bookings.to_dict() == booking_counts.to_dict()
    assert (residuals**2).to_numpy().sum() <= 0.35 * (features**2).to_numpy().sum()
    assert (
        dict(values(centroids_df, "segment", "people"))
        == people.groupby("segment").size().to_dict()
    )
    assert set(people.segment) == set(range(5))
    assert values(models.customer_segments(spark, sample)) == values(segments_df)


def test_linkage_meets_precision_and_recall_targets_for_records_without_email(
    spark, tmp_path
):
    # Synthetic people with known identities, including typos, duplicate names, secondary emails and a shared desk email.
    rng, patrons, person_id_by_key = Random(0), [], {}
    names = [
        ["".join(rng.choices(ascii_lowercase, k=7)) for _ in range(2)]
        for _ in range(900)
    ]
    for person_id, (given_name, family_name) in enumerate(names + names[:30]):
        person_id_by_key |= {
            hash_key(f"email|{person_id}@{host}.example"): person_id
            for host in ("home", "work")
        }
        addresses = [
            f"{person_id}@home.example",
            f"{person_id}@work.example",
            "desk@venue.example",
            None,
        ]
        for email in rng.choices(
            addresses, weights=[70, 8, 4, 18], k=rng.randint(1, 4)
        ):
            person_id_by_key[hash_key(f"hopscotch|patron|{len(patrons)}")] = person_id
            contact_fields = dict(
                contact_email=email,
                given_name=given_name,
                family_name=family_name[rng.random() < 0.1 :],
            )
            patrons.append(
                row(
                    "patrons",
                    patron_key=len(patrons),
                    operator_key=rng.randrange(20),
                    **contact_fields,
                )
            )
    links = models.learned_customer_linkage(
        spark, write_feeds(tmp_path, make_valid_tables(patrons=patrons))
    ).collect()

    linkable_person_ids = {
        person_id_by_key.get(hash_key(f"email|{patron['contact_email']}"))
        for patron in patrons
    }
    true_positives = sum(
        person_id_by_key.get(link.linked_person_key)
        == person_id_by_key[link.customer_key]
        for link in links
    )
    assert len(links) == sum(patron["contact_email"] is None for patron in patrons)
    assert true_positives / sum(link.status == "linked" for link in links) >= 0.95
    assert (
        true_positives
        / sum(
            person_id_by_key[link.customer_key] in linkable_person_ids for link in links
        )
        >= 0.7
    )
    assert hash_key("email|desk@venue.example") not in {
        link.linked_person_key for link in links
    }


def test_linkage_disambiguates_duplicate_names_by_session_time_and_counts_candidates(
    spark, tmp_path
):
    # Synthetic people: three per name (morning, afternoon or evening sessions), plus 30 with one name and no bookings.
    rng = Random(1)
    patrons = []
    versions = []
    expected = {}

    def add_record(name: str, email: str | None, hour: int | None = None) -> str:
        patron_key = len(patrons)
        patrons.append(
            row("patrons", patron_key=patron_key, contact_email=email, family_name=name)
        )
        if hour:
            booking = dict(
                reservation_key=patron_key,
                patron_key=patron_key,
                session_start_ts=f"2025-03-08T{hour:02}:00:00Z",
            )
            versions.append(row("reservation_versions", **booking))
        return hash_key(f"hopscotch|patron|{patron_key}")

    for name in ("".join(rng.choices(ascii_lowercase, k=8)) for _ in range(60)):
        for hour in (8, 14, 20):
            for _ in range(2):
                add_record(name, f"{name}{hour}@home.example", hour + rng.randint(0, 1))
            expected[add_record(name, None, hour)] = (
                "linked",
                3,
                hash_key(f"email|{name}{hour}@home.example"),
            )
    for i in range(30):
        add_record("Smith", f"smith{i}@home.example")
    expected[add_record("Smith", None)] = ("ambiguous", 30, None)
    expected[add_record("Nobody", None)] = ("none", 0, None)

    data_dir = write_feeds(
        tmp_path, make_valid_tables(patrons=patrons, reservation_versions=versions)
    )
    for max_people_per_name in (1, 4):
        links = models.learned_customer_linkage(
            spark, data_dir, most_bearers=max_people_per_name
        ).collect()
        assert {
            link[0]: (link.status, link.candidate_people, link.linked_person_key)
            for link in links
        } == expected

"""The models, judged on years that they have not seen. All names are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.models import identity, queries
from perdiem.models.anomaly import SIGNALS, compute_anomaly_scores
from perdiem.models.expectations import expected_costs, urgency_probabilities
from perdiem.models.forecast import forecast_monthly_spend
from perdiem.models.identity import match_identities, rank_people_by_spend
from perdiem.plans.fact import trip_fact
from perdiem.plans.records import RecordReader
from perdiem.plans.silver import clean
from perdiem.reports import discover_queries
from tests.support import (
    make_dataframe,
    payment,
    make_bronze_df,
    max_shuffle_write_rows,
    sql_result,
    trip,
    tuples,
)


@pytest.fixture(scope="module")
def fact(sample_dir):
    return sql_result("gold_trip_fact", sample_dir).to_pandas()


@pytest.mark.parametrize("query", discover_queries(queries).values())
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_holdout_labels_do_not_leak_into_predictions(spark, odd_dir):
    fact_df = RecordReader(spark, odd_dir).fact(c.AGENCY, c.JOB_TITLE)
    is_holdout = F.col(c.YEAR) >= 2024
    perturbed_df = fact_df.withColumns(
        {
            c.VALUE: F.when(is_holdout, 3).otherwise(1) * F.col(c.VALUE),
            c.URGENT: F.when(is_holdout, True).otherwise(F.col(c.URGENT)),
        }
    )
    for model in (expected_costs, urgency_probabilities):
        baseline, perturbed = (
            sorted(row[-1] for row in model(df, 2024).collect())
            for df in (fact_df, perturbed_df)
        )
        assert baseline and all(0 < value < math.inf for value in baseline)
        assert perturbed == pytest.approx(baseline, rel=1e-3)


def test_predictions_are_null_without_training_data(spark, odd_dir):
    fact_df = RecordReader(spark, odd_dir).fact(c.AGENCY, c.JOB_TITLE)
    for model in (expected_costs, urgency_probabilities):
        assert {row[-1] for row in model(fact_df, 1900).collect()} == {None}


def test_models_predict_from_single_training_row(spark):
    holdout_fields = {c.START: "01/01/9024", c.END: "31/12/9999", c.AGENCY: None}
    rows = [
        trip("1", "100,00", **{c.URGENT: "NÃO"}),
        trip("2", "5,00", **holdout_fields),
    ]
    legs_df = clean(make_bronze_df(spark, c.LEGS), c.LEGS)
    fact_df = trip_fact(clean(make_bronze_df(spark, c.TRIPS, *rows), c.TRIPS), legs_df)
    assert expected_costs(fact_df, 2024).first().expected_value == pytest.approx(100)
    assert 0 <= urgency_probabilities(fact_df, 2024).first().urgent_probability < 0.5


def test_segmentation_handles_fewer_travelers_than_segments(spark, tmp_path):
    make_bronze_df(spark, c.TRIPS, trip("1")).write.parquet(
        f"{tmp_path}/viagem.parquet"
    )
    assert tuples(queries.traveler_segments(spark, str(tmp_path)), "segment") == [(0,)]


def test_forecast_excludes_target_year_from_training(spark, sample_dir):
    trips_df = RecordReader(spark, sample_dir).trips(c.AGENCY)
    with_holdout, without_holdout = (
        tuples(forecast_monthly_spend(df, 2025).drop("actual_spend"))
        for df in (trips_df, trips_df.where(F.col(c.YEAR) < 2025))
    )
    assert with_holdout == [pytest.approx(row) for row in without_holdout]


def test_forecast_includes_earliest_years_in_training(spark, sample_dir):
    trips_df = RecordReader(spark, sample_dir).trips(c.AGENCY)
    multiplier = F.when((F.col(c.YEAR) == 2011) & (F.col(c.MONTH) == 1), 50).otherwise(
        1
    )
    baseline, perturbed = (
        forecast_monthly_spend(df, 2026)
        .where("mes = 1")
        .agg(F.sum("forecast_spend"))
        .first()[0]
        for df in (trips_df, trips_df.withColumn(c.VALUE, multiplier * F.col(c.VALUE)))
    )
    assert perturbed > 1.05 * baseline


def test_injected_anomalies_are_detected_with_correct_reason(spark):
    trips, legs, payments, tickets = [], [], [], []
    for trip_id in [*SIGNALS, *map(str, range(300))]:
        cost = 90_000 if trip_id == "cost" else 300 + len(trips) % 7
        end_date = "12/03/2021" if trip_id == "duration" else "12/03/2020"
        trips.append(
            trip(trip_id, str(cost), **{c.TICKET_COST: "200", c.END: end_date})
        )
        city = "Longínqua" if trip_id == "route" else "Alfa"
        legs.append(
            {c.TRIP_ID: trip_id, c.TO_CITY: city, c.TO_STATE: "AA", c.MODE: "Aéreo"}
        )
        if trip_id != "missing_details":
            payments.append(
                payment(trip_id, "9000" if trip_id == "payments" else str(cost + 200))
            )
        tickets.append(
            {c.TRIP_ID: trip_id, c.FARE: "5000" if trip_id == "tickets" else "200"}
        )

    tables = {c.TRIPS: trips, c.LEGS: legs, c.PAYMENTS: payments, c.TICKETS: tickets}
    trips, legs, *detail_dfs = (
        clean(make_bronze_df(spark, e, *rows), e) for e, rows in tables.items()
    )
    scores_df = compute_anomaly_scores(trip_fact(trips, legs), *detail_dfs)
    top_df = scores_df.orderBy(F.desc("anomaly_score")).limit(len(SIGNALS))
    assert tuples(top_df, c.TRIP_ID, "main_reason") == [
        (name, name) for name in sorted(SIGNALS)
    ]


def test_anomaly_ranking_meets_precision_and_recall_thresholds(spark, sample_dir):
    reader = RecordReader(spark, sample_dir)
    fact_df = reader.fact(c.AGENCY)
    payments_df = reader.payments()
    tickets_df = reader.tickets()
    # Inflate declared costs and payments far above the ticket fares for about 2% of flights.
    flights_df = fact_df.where(
        (F.col(c.TICKET_COST) > 100) & (F.pmod(F.hash(c.TRIP_ID), F.lit(50)) == 0)
    )
    anomaly_ids = {
        trip_id for (trip_id,) in tuples(flights_df.dropna(subset=c.TRIP_ID), c.TRIP_ID)
    }

    def inflate_columns(factor: int, *columns: str) -> dict:
        multiplier = F.when(F.col(c.TRIP_ID).isin(anomaly_ids), factor).otherwise(1)
        return {column: multiplier * F.col(column) for column in columns}

    inflated_df = fact_df.withColumns(inflate_columns(12, c.VALUE, c.TICKET_COST))
    scores_df = compute_anomaly_scores(
        inflated_df, payments_df.withColumns(inflate_columns(60, c.PAID)), tickets_df
    )
    max_scores_df = scores_df.groupBy(c.TRIP_ID).agg(
        F.max("anomaly_score").alias("score")
    )
    ranked_ids = [
        trip_id for trip_id, _ in max_scores_df.orderBy(F.desc("score")).collect()
    ]
    precision = len(anomaly_ids.intersection(ranked_ids[: len(anomaly_ids)])) / len(
        anomaly_ids
    )
    recall = len(anomaly_ids.intersection(ranked_ids[: len(ranked_ids) // 50])) / len(
        anomaly_ids
    )
    assert len(anomaly_ids) > 30 and precision >= 0.7 and recall >= 0.9


def test_anomaly_scores_do_not_saturate_on_extreme_values(spark):
    amounts = {"usual": "100", "absurd": "1" + "0" * 20, "more absurd": "1" + "0" * 40}
    rows = {
        c.TRIPS: map(trip, amounts),
        c.PAYMENTS: map(payment, amounts, amounts.values()),
    }
    trips_df, payments_df, tickets_df, legs_df = (
        clean(make_bronze_df(spark, entity, *rows.get(entity, [])), entity)
        for entity in c.ENTITIES
    )
    scores_df = compute_anomaly_scores(
        trip_fact(trips_df, legs_df), payments_df, tickets_df
    )
    scores, trip_ids = zip(*tuples(scores_df, "anomaly_score", c.TRIP_ID))
    assert list(trip_ids) == list(amounts) and len(set(scores)) == 3


@pytest.fixture(scope="module")
def identities(spark):
    """Match (CPF, name, agency, cost) rows whose cost encodes the ground-truth person label."""
    cpf_a = "***.111.111-11"
    cpf_b = "***.222.222-22"
    cpf_c = "***.333.333-33"
    rows = [
        (cpf_a, "JOÃO EXEMPLO SILVA", "A", 1.0),
        (cpf_a, "joao exemplo silva ", "B", 1.0),
        (cpf_a, "JOÃO EXEMPLO SILVA".encode().decode("latin-1"), "A", 1.0),
        (cpf_a, "JOAO EXMEPLO SILVA", "A", 1.0),
        (None, "João Exemplo Silva", "C", 1.0),
        (cpf_a, "BEATRIZ MODELO", "A", 2.0),
        (cpf_b, "CARLA AMOSTRA", "A", 3.0),
        (cpf_b, "Sem informação", "B", 3.0),
        ("", "CARLA AMOSTRA", "A", 3.0),
        (cpf_c, "CARLA AMOSTRA", "B", 4.0),
        (None, "CARLA AMOSTRA", "C", 5.0),
        ("***.***.***-**", "Identidade reservada", "A", 900.0),
        (None, None, None, 900.0),
    ]
    schema = f"{c.CPF} string, {c.NAME} string, {c.AGENCY} string, {c.VALUE} double"
    return match_identities(make_dataframe(spark, schema, rows))


def test_matches_name_variants_but_not_different_people_sharing_name_or_cpf(identities):
    labels_by_person = defaultdict(list)
    for person_id, label in tuples(identities, "person_id", c.SPEND):
        labels_by_person[person_id].append(label)
    assert labels_by_person.pop(None) == [900.0] * 2
    assert sorted(labels_by_person.values()) == [
        [1.0] * 5,
        [2.0],
        [3.0] * 3,
        [4.0],
        [5.0],
    ]


def test_fuzzy_matches_short_names_and_unambiguous_typos_without_cpf(spark):
    cpf_a = "***.111.111-11"
    cpf_b = "***.222.222-22"
    cpf_c = "***.333.333-33"
    rows = [(cpf_a, "ANA LIMA"), (cpf_a, "ANA LIM"), (None, "ANA ILMA")]
    rows += [(cpf_b, "RUI SOUSA"), (cpf_c, "RUI SOUZA"), (None, "RUI SOUA")]
    df = make_dataframe(spark, f"{c.CPF} string, {c.NAME} string", rows)
    matched_df = match_identities(
        df.withColumns({c.AGENCY: F.lit("A"), c.VALUE: F.lit(1.0)})
    )
    matches = {
        name: rest
        for name, *rest in tuples(matched_df, c.NAME, "person_id", "match_rule")
    }
    assert matches["ANA LIM"] == [matches["ANA LIMA"][0], "similar_name"]
    assert matches["ANA ILMA"] == [
        matches["ANA LIMA"][0],
        "only_person_with_similar_name",
    ]
    assert matches["RUI SOUA"][1] == "unmatched"
    assert len({person_id for person_id, _ in matches.values()}) == 4


def generate_people(size: int, per_number: int = 1) -> list[tuple[str, str]]:
    """Return numbers and names that are made up for the tests."""
    rng = random.Random(0)
    return [
        (str(n // per_number), "".join(rng.choices("ABCDEFGHIJ", k=30)))
        for n in range(size)
    ]


def get_person_matches(spark, rows) -> dict[str, list[str]]:
    df = make_dataframe(spark, f"{c.CPF} string, {c.NAME} string", rows)
    matched_df = match_identities(
        df.withColumns({c.AGENCY: F.lit("A"), c.VALUE: F.lit(1.0)})
    )
    return {
        name: rest
        for name, *rest in tuples(matched_df, c.NAME, "person_id", "match_rule")
    }


def test_fuzzy_matching_does_not_shuffle_one_row_per_character(spark):
    people, matches = generate_people(1000), {}
    name = people[0][1]
    rows = [*people, (None, name[1:])]
    assert max_shuffle_write_rows(
        spark, lambda: matches.update(get_person_matches(spark, rows))
    ) <= 2 * len(rows)
    assert matches[name[1:]] == [matches[name][0], "only_person_with_similar_name"]


def test_dissimilar_names_sharing_cpf_are_filtered_before_linking(spark, monkeypatch):
    row_counts = []
    original_linked_groups = identity.linked_groups

    def spy_linked_groups(memberships, *columns):
        row_counts.append(memberships.count())
        return original_linked_groups(memberships, *columns)

    monkeypatch.setattr(identity, "linked_groups", spy_linked_groups)
    people = generate_people(1000, per_number=2)
    cpf, name = people[0]
    matches = get_person_matches(spark, [*people, (cpf, name[1:])])
    assert matches[name[1:]] == [matches[name][0], "similar_name"]
    assert len({person_id for person_id, _ in matches.values()}) == len(people)
    assert 2 <= sum(row_counts) < 100


def test_ranks_people_by_total_spend_across_name_variants(identities):
    ranked_rows = tuples(
        rank_people_by_spend(identities), "position", c.SPEND, "spellings"
    )
    assert [row[1] for row in ranked_rows] == [9.0, 5.0, 5.0, 4.0, 2.0]
    assert ranked_rows[0] == (1, 9.0, 3)

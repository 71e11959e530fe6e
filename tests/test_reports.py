"""Tests for the audit reports, using small synthetic datasets with known results."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.audit import queries
from tests.support import make_lineage, payment, trip, tuples, write_data_folder


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, trips=(), payments=(), tickets=(), legs=()):
        tables = dict(zip(c.ENTITIES, (trips, payments, tickets, legs)))
        return query(spark, write_data_folder(tmp_path, tables, {}))

    return run_query


def make_period(start: str, end: str) -> dict:
    return {c.START: start, c.END: end}


def test_correction_reassigns_spend_to_corrected_agency(run):
    trips = [
        trip("1", "900,00", **make_lineage(2021)),
        trip("1", "90,00", **{c.AGENCY: "Órgão B"}, **make_lineage(2022)),
        trip(None, "5,00"),
        trip(None, "5,0"),
    ]
    assert tuples(run(queries.spend_after_corrections, trips)) == [
        ("Órgão A", 2020, 2, 1, 905.0, 5.0, 900.0),
        ("Órgão B", 2020, 1, 1, 90.0, 90.0, 0.0),
    ]


def test_only_currently_cancelled_trips_with_unrefunded_payments_are_outstanding(run):
    statuses = [
        ("owed", "Realizada", 2021),
        ("owed", "CANCELADA ", 2022),
        ("reinstated", "Cancelada", 2021),
        ("reinstated", "Realizada", 2022),
        ("refunded", "Não realizada", 2021),
    ]
    trips = [
        trip(trip_id, **{c.STATUS: status}, **make_lineage(year))
        for trip_id, status, year in statuses
    ]
    payments = [payment(trip_id, "100,00") for trip_id, _, _ in statuses]
    payments += [payment("owed", "-30,00"), payment("refunded", "-100,00")]
    result_df = run(queries.cancelled_trips_paid, trips, payments)
    assert tuples(result_df, c.TRIP_ID, "refunded", "outstanding") == [
        ("owed", 30.0, 70.0)
    ]


def test_first_digit_screening_detects_amounts_clustered_below_a_limit(run):
    amounts_by_agency = {
        "natural": [10 * 1000 ** (n / 300) for n in range(300)],
        "limited": [7990] * 300,
    }
    payments = [
        payment(str(n), f"{amount:.2f}".replace(".", ","), **{c.AGENCY: agency})
        for agency, amounts in amounts_by_agency.items()
        for n, amount in enumerate(amounts)
    ]
    limited, natural = (
        run(queries.first_digit_screening, [], payments).orderBy(c.AGENCY).collect()
    )
    assert natural.mean_abs_deviation < 0.006 and natural.chi_square < 2
    assert limited.favored_digit == 7 and limited.chi_square > 1000


def test_allowance_overclaims_are_based_on_peer_rate_and_trip_duration(run):
    claims = [
        *((f"usual {n}", "TÉCNICO", "250,00", "2,5") for n in range(5)),
        ("other title", "DIRETOR", "900,00", "2,5"),
        ("no title", None, "9.000,00", "90"),
        ("high rate", "TÉCNICO", "500,00", "2,5"),
        ("many days", "TÉCNICO", "1.000,00", "10"),
    ]
    trips = [
        trip(trip_id, cost, **{c.JOB_TITLE: title})
        for trip_id, title, cost, _ in claims
    ]
    legs = [
        {c.TRIP_ID: trip_id, c.ALLOWANCES: allowances}
        for trip_id, _, _, allowances in claims
    ]
    result_df = run(queries.allowance_overclaims, trips, legs=legs)
    assert tuples(result_df, c.TRIP_ID, "excess") == [
        ("high rate", 250.0),
        ("many days", 700.0),
    ]


def test_trips_to_same_city_separated_by_a_weekend_merge_into_one_stay(run):
    visits = [
        ("Alfa", "02/03/2020", "06/03/2020"),
        ("Alfa", "03/03/2020", "03/03/2020"),
        ("Alfa", "09/03/2020", "13/03/2020"),
        ("Beta", "14/03/2020", "16/03/2020"),
        ("Alfa", "17/03/2020", "20/03/2020"),
    ]
    trips = [
        trip(str(n), **make_period(*dates)) for n, (_, *dates) in enumerate(visits)
    ]
    legs = [{c.TRIP_ID: str(n), c.TO_CITY: visit[0]} for n, visit in enumerate(visits)]
    corrected = {**trips[-1], c.ALLOWANCE_COST: "1,00"}
    result_df = run(queries.split_stays, [*trips, corrected], legs=legs)
    assert tuples(result_df, c.MAIN_CITY, c.START, c.END, c.TRIP_COUNT, c.SPEND) == [
        ("Alfa", date(2020, 3, 2), date(2020, 3, 13), 3, 300.0)
    ]


def test_spend_change_is_decomposed_into_count_duration_and_price(run):
    trips = [
        trip("1", "200,00", **make_period("01/03/2019", "02/03/2019")),
        *(
            trip(trip_id, "450,00", **make_period("01/03/2020", "03/03/2020"))
            for trip_id in "23"
        ),
        trip("after a gap", **make_period("01/03/2022", "03/03/2022")),
    ]
    result_df = run(queries.spend_change_factors, trips)
    assert tuples(result_df) == [("Órgão A", 2020, 700.0, 200.0, 200.0, 300.0)]


def test_expensive_new_route_does_not_affect_fare_index(run):
    purchases = [("Beta", 2019, "100"), ("Beta", 2020, "110"), ("Gama", 2020, "9000")]
    tickets = [
        {
            c.FROM_CITY: "Alfa",
            c.TO_CITY: city,
            c.PURCHASE_DATE: f"01/03/{year}",
            c.FARE: fare,
        }
        for city, year, fare in [*purchases, ("Delta", 2021, "5")]
    ]
    index_rows = tuples(
        run(queries.fare_price_index, tickets=tickets), "purchase_year", "price_index"
    )
    assert dict(index_rows) == pytest.approx({2019: 100, 2020: 110, 2021: 110})


def test_urgent_trips_are_compared_only_with_similar_regular_trips(run):
    trips = [
        trip("1", "100,00", **{c.URGENT: "NÃO"}),
        trip("2", "150,00", **{c.URGENT: "SIM"}),
        trip("3", "9.000,00", **{c.URGENT: "SIM", c.END: "30/03/2020"}),
    ]
    assert tuples(run(queries.urgency_premium, trips)) == [
        ("Órgão A", 2, 1, 150.0, 100.0, 1.5)
    ]


def test_late_delivery_profile_uses_first_ingestion_of_each_trip(run):
    loads = [("1", 2021), ("2", 2021), ("3", 2021), ("1", 2024), ("4", 2024)]
    result_df = run(
        queries.late_delivery_profile,
        [trip(trip_id, **make_lineage(y)) for trip_id, y in loads],
    )
    assert tuples(result_df, "years_later", "known_share") == [(1, 0.75), (4, 1.0)]


def test_load_with_different_amount_format_is_flagged_as_drift(run):
    amount_formats = {2020: "{},00", 2021: "{},50", 2022: "R$ {},00"}
    payments = [
        payment("1", template.format(n or "?"), **make_lineage(year))
        for year, template in amount_formats.items()
        for n in range(50)
    ]
    result_df = run(queries.quality_load_drift, payments=payments)
    drift_flags = tuples(result_df.select(F.year(c.INGESTED_AT), "drifted"))
    assert drift_flags == [(2020, False), (2021, False), (2022, True)]


def test_agency_is_ranked_under_its_most_frequent_spelling(run):
    # The mojibake is deliberate: UTF-8 bytes decoded as Latin-1.
    mojibake = "Órgão A".encode().decode("latin-1")
    names = ["Órgão A", "Órgão A", "ÓRGÃO A ", "Orgao A", mojibake, "Órgão B", None]
    trips = [trip(str(n), **{c.AGENCY: name}) for n, name in enumerate(names)]
    assert tuples(run(queries.agency_ranking_merged, trips)) == [
        (None, 1, 100.0, 1),
        ("Órgão A", 4, 500.0, 5),
        ("Órgão B", 1, 100.0, 1),
    ]

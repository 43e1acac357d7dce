"""Test report boundary conditions on synthetic searches against hand-calculated results."""

from datetime import timedelta
from decimal import Decimal

import pytest

from farelake.queries import auditing, reporting
from tests.awkward_tables import write_tables
from tests.support import RUN_DATE, offer, stored, values


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, searches, **tables):
        return query(
            spark, write_tables(tmp_path, {"flight_searches": searches, **tables})
        )

    return run_query


def run_date_plus(days):
    return RUN_DATE + timedelta(days=days)


def make_timed_offer(price, departure_time, arrival_time):
    times = {"departure_airport": departure_time, "arrival_airport": arrival_time}
    return offer(
        "AA1",
        price,
        **{field: {"time": f"2025-04-01 {time}"} for field, time in times.items()},
    )


def make_week_ahead_search(day_offset, route, *offers):
    return stored(
        list(offers), route, run_date_plus(day_offset), run_date_plus(day_offset + 7)
    )


def test_self_transfer_requires_90_to_720_minute_layover_and_strictly_lower_fare(run):
    onward_offers = [
        make_timed_offer(1, "09:29", "23:00"),
        make_timed_offer(2, "20:01", "23:00"),
        make_timed_offer(40, "20:00", "23:00"),
    ]
    searches = [
        stored([make_timed_offer(50, "06:00", "08:00")], "A-B"),
        stored([*onward_offers, make_timed_offer(45, "09:30", "23:00")], "B-C"),
        stored([make_timed_offer(30, "09:30", "23:00")], "B-D"),
        stored([make_timed_offer(30, "09:30", "23:00")], "B-E"),
        *(
            stored([offer("AA1", fare)], f"A-{dest}")
            for dest, fare in zip("CDE", (100, 80, 80.01))
        ),
    ]
    deals_df = run(reporting.self_transfer_deals, searches)
    assert values(
        deals_df, "destination", "via_airport", "transfer_minutes", "saving_usd"
    ) == [
        ("C", "B", 720, 10),
        ("E", "B", 90, Decimal("0.01")),
    ]


def test_earliest_arrival_allows_extra_legs_but_enforces_min_transfer_time(run):
    searches = [
        stored(
            [
                make_timed_offer(1, "06:00", "08:00"),
                make_timed_offer(2, "05:00", "09:00"),
            ],
            "A-B",
        ),
        stored([make_timed_offer(1, "06:00", "20:00")], "A-C"),
        stored([make_timed_offer(1, "06:00", "24:00")], "A-F"),
        stored(
            [
                make_timed_offer(1, "09:29", "10:00"),
                make_timed_offer(2, "09:30", "11:00"),
            ],
            "B-C",
        ),
        stored(
            [
                make_timed_offer(1, "12:30", "15:00"),
                make_timed_offer(2, "13:00", "14:00"),
            ],
            "C-D",
        ),
        stored([make_timed_offer(1, "15:29", "16:00")], "D-E"),
        stored([make_timed_offer(1, "18:00", "19:00")], "D-A"),
    ]
    arrivals = values(
        run(reporting.earliest_arrivals, searches), "airport", "arrival_time"
    )
    assert {airport: time[-5:] for airport, time in arrivals} == {
        "B": "08:00",
        "C": "11:00",
        "D": "14:00",
    }


def test_fare_index_chains_only_routes_observed_on_both_dates(run):
    fares_by_day = {
        0: {"A": 100, "B": 10},
        1: {"A": 200, "B": 80, "C": 900},
        4: {"C": 450},
        5: {"A": 1},
    }
    searches = [
        make_week_ahead_search(day, f"{origin}-X", offer("AA1", fare))
        for day, fares_by_origin in fares_by_day.items()
        for origin, fare in fares_by_origin.items()
    ]
    index_df = run(reporting.fare_index, searches)
    _, matched_counts, link_ratios, index_levels = zip(
        *values(index_df.drop("days_ahead"))
    )
    assert matched_counts == (0, 2, 1, 0)
    assert link_ratios == pytest.approx(
        (1, 4, 0.5, 1)
    ) and index_levels == pytest.approx((100, 400, 200, 200))


def test_outliers_must_exceed_both_thresholds_in_groups_of_at_least_ten(run):
    fares = [49.99, 50, 98, 99, 100, 101, 102, 103, 150, 150.01]
    searches = [
        make_week_ahead_search(day, "A-X", offer("AA1", fare))
        for day, fare in enumerate(fares)
    ]
    searches += [
        make_week_ahead_search(day, "B-X", offer("AA1", fare))
        for day, fare in enumerate(fares[:9])
    ]
    outliers_df = run(reporting.fare_outliers, searches)
    assert values(outliers_df, "price_usd", "median_usd", "mad_usd", "direction") == [
        (Decimal("49.99"), 100, 2, "low"),
        (Decimal("150.01"), 100, 2, "high"),
    ]


def test_fare_validity_period_ends_when_price_changes_or_flight_is_missing(run):
    offers_by_day = {
        0: [offer("AA1", 100), offer("AA1", 130)],
        1: [],
        3: [offer("AA1", 100)],
        4: [{"price": 70}],
        6: [offer("AA1", 100)],
        9: [offer("AA1", 90)],
    }
    searches = [
        stored(offers, run=run_date_plus(day)) for day, offers in offers_by_day.items()
    ]
    history_df = run(reporting.flight_fare_history, searches)
    assert values(
        history_df, "valid_from", "valid_to", "price_usd", "observations", "is_current"
    ) == [
        (run_date_plus(0), run_date_plus(4), 100, 2, False),
        (run_date_plus(6), run_date_plus(9), 100, 1, False),
        (run_date_plus(9), None, 90, 1, True),
    ]


def test_collection_gaps_are_detected_from_first_route_search_to_latest_run(run):
    gaps_df = run(
        auditing.collection_gaps,
        [
            make_week_ahead_search(day, route)
            for day in (1, 2, 5)
            for route in ("A-X", "UNLISTED-X")
        ],
        routes=[
            {"origin": origin, "destination": "X"} for origin in ("A", "A", "NEVER")
        ],
        horizons=[{"days_ahead": 1}, {"days_ahead": 7}],
        daily_runs=[{"run_date": run_date_plus(0)}, {"run_date": run_date_plus(6)}],
    )
    assert values(gaps_df) == [
        ("A", "X", 1, run_date_plus(1), run_date_plus(6), 6, True),
        ("A", "X", 7, run_date_plus(3), run_date_plus(4), 2, False),
        ("A", "X", 7, run_date_plus(6), run_date_plus(6), 1, True),
    ]

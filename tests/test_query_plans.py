"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql.functions import col

from farelake.operators.keys import first_per_key
from farelake.plans.marts import build_ranked_offers
from farelake.queries import get_all_queries
from farelake.queries.inputs import InputTables
from tests.support import RUN_DATE, get_physical_plan

EXPECTED_SHUFFLE_COUNTS = {
    "explode_offers": 0,
    "daily_price_stats": 0,
    "collapsed_offers": 0,
    "overlooked_cheaper_offers": 0,
    "flight_legs": 0,
    "journey_totals": 0,
    "best_value_offers": 0,
    "airline_min_price": 1,
    "booking_curve": 1,
    "daily_filled_prices": 1,
    "departure_slot_fares": 1,
    "fare_outliers": 1,
    "flight_fare_history": 1,
    "offer_churn": 1,
    "rolling_horizon_fares": 1,
    "trends_as_of": 1,
    "airline_head_to_head": 2,
    "new_low_count": 2,
    "top_price_drops": 2,
}


@pytest.fixture
def inputs(spark, data_dir):
    return InputTables(spark, data_dir)


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize("query", EXPECTED_SHUFFLE_COUNTS)
def test_query_parses_payloads_once_with_expected_shuffle_count(spark, data_dir, query):
    plan = get_physical_plan(get_all_queries()[query](spark, data_dir))
    assert (plan.count("from_json("), count_shuffles(plan)) == (
        1,
        EXPECTED_SHUFFLE_COUNTS[query],
    )
    assert "Python" not in plan and "MapInArrow" not in plan


def test_ranking_has_no_shuffle_and_trends_have_one(inputs):
    plans = [
        get_physical_plan(df)
        for df in (build_ranked_offers(inputs.raw), inputs.trends())
    ]
    assert [(plan.count("from_json("), count_shuffles(plan)) for plan in plans] == [
        (1, 0),
        (1, 1),
    ]


def test_only_requested_fields_are_parsed(inputs):
    assert "booking_token" in get_physical_plan(inputs.offers("booking_token"))
    assert "booking_token" not in get_physical_plan(inputs.offers())


def test_staging_view_supports_predicate_pushdown_and_partition_pruning(inputs):
    staging_df = inputs.warehouse_with_history().publish_staging()
    plan = get_physical_plan(staging_df.filter(col("run_date") == RUN_DATE))
    assert f"EqualTo(run_date,{RUN_DATE})" in plan
    assert re.search(rf"PartitionFilters: \[.*run_date#\d+ = {RUN_DATE}", plan)


@pytest.mark.parametrize(
    "query",
    ["pending_searches", "collection_gaps", "watch_list_audit", "load_freshness"],
)
def test_key_only_queries_prune_payload_column(spark, data_dir, query):
    assert "raw_payload" not in get_physical_plan(
        get_all_queries()[query](spark, data_dir)
    )


def test_partial_window_group_limit_reduces_skew_before_shuffle(
    spark, data_dir, inputs
):
    first_records_df = first_per_key(inputs.records, ["search_id"], ["record_id"])
    reports = [
        get_all_queries()[name]
        for name in ("top_price_drops", "cheapest_per_route_today")
    ]
    for df in (first_records_df, *(report(spark, data_dir) for report in reports)):
        assert re.search(
            r"WindowGroupLimit\n.*\nArguments: .*Partial", get_physical_plan(df)
        )

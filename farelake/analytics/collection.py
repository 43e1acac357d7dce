"""Data collection health reports: watch list coverage, gaps and late-arriving data."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    forall,
    lag,
    lit,
    size,
    when,
)

from farelake.functions.times import date_array, days_ahead, on_dates, utc_date
from farelake.operators.planning import WatchList, build_horizon_array
from farelake.operators.validation import has_long_code
from farelake.schemas import ROUTE_KEY

_VALID_CODE_PATTERN = r"^[A-Z0-9]+\z"


def route_coverage(
    searches: DataFrame, watch_list: WatchList, run_dates: Collection[date]
) -> DataFrame:
    """Report completeness, freshness and empty staged searches for each watched or stored route.

    Searches count as missing only from the route's first stored run date onwards. The missing count
    is derived by subtraction, which avoids building the full search grid.
    """
    was_planned = on_dates(run_dates) & days_ahead().isin(*watch_list.horizons)
    route_stats = searches.groupBy(*ROUTE_KEY).agg(
        count("*").alias("stored"),
        count_if(size("offers") == 0).alias("empty_searches"),
        count_if(utc_date("pulled_at") > col("run_date")).alias("loaded_late"),
        count_if(was_planned).alias("as_planned"),
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
    )
    expected_dates = F.filter(
        date_array(run_dates), lambda d: d >= coalesce("first_run_date", d)
    )
    missing_count = size(expected_dates) * len(set(watch_list.horizons)) - col(
        "as_planned"
    )
    return (
        watch_list.distinct_routes()
        .withColumn("is_listed", lit(True))
        .join(route_stats, ROUTE_KEY, "full")
        .fillna(0)
        .fillna(False)
        .select(
            *ROUTE_KEY,
            "is_listed",
            "stored",
            "empty_searches",
            "loaded_late",
            when(col("is_listed"), missing_count).otherwise(0).alias("missing"),
            "first_run_date",
            "last_run_date",
        )
    )


def collection_gaps(
    raw: DataFrame, watch_list: WatchList, end_date: date | None
) -> DataFrame:
    """Find date ranges with no collected data for each watched route and horizon.

    Covers the route's first stored run date through `end_date`. Gaps are derived from consecutive
    stored dates, which avoids generating a row for each missing day.
    """
    last_day = lit(end_date).cast("date")
    watched_searches = raw.select(
        *ROUTE_KEY, days_ahead().alias("days_ahead"), "run_date"
    ).join(watch_list.distinct_routes(), ROUTE_KEY, "left_semi")
    collected = watched_searches.filter(
        col("days_ahead").isin(*watch_list.horizons) & (col("run_date") <= last_day)
    )
    sentinel_dates = array(date_sub("first_day", 1), date_add(last_day, 1))
    sentinel_rows = (
        watched_searches.groupBy(*ROUTE_KEY)
        .agg(F.min("run_date").alias("first_day"))
        .filter(col("first_day") <= last_day)
        .withColumn("days_ahead", explode(build_horizon_array(watch_list.horizons)))
        .select(*ROUTE_KEY, "days_ahead", explode(sentinel_dates).alias("run_date"))
    )
    prev_date = lag("run_date").over(
        Window.partitionBy(*ROUTE_KEY, "days_ahead").orderBy("run_date")
    )
    return (
        collected.unionByName(sentinel_rows)
        .select(
            *ROUTE_KEY,
            "days_ahead",
            date_add(prev_date, 1).alias("gap_start"),
            date_sub("run_date", 1).alias("gap_end"),
        )
        .filter(col("gap_start") <= col("gap_end"))
        .withColumn("gap_days", datediff("gap_end", "gap_start") + 1)
        .withColumn("is_open", col("gap_end") == last_day)
    )


def watch_list_audit(routes: DataFrame, raw: DataFrame) -> DataFrame:
    """Validate the watch list and return one row per listed route and failed check.

    A single response for a `too_long` code causes that day's entire batch to be rejected. Among
    routes with a `shared_id`, only one can be stored. The other problems waste API calls or split
    an airport's history.
    """
    route_records = routes.select(*ROUTE_KEY, lit(True).alias("listed")).unionByName(
        raw.select(*ROUTE_KEY, lit(False).alias("listed"))
    )
    checks = {
        "repeated": col("listings") > 1,
        "too_long": has_long_code(),
        "untidy_code": ~forall(
            array(*ROUTE_KEY), lambda code: code.rlike(_VALID_CODE_PATTERN)
        ),
        "same_airport": col("origin") == col("destination"),
        "shared_id": col("namesakes") > 1,
        "never_stored": col("stored") == 0,
    }
    failed_checks = array_compact(
        array(*[when(cond, name) for name, cond in checks.items()])
    )
    return (
        route_records.groupBy(*ROUTE_KEY)
        .agg(
            count_if("listed").alias("listings"),
            count_if(~col("listed")).alias("stored"),
        )
        .withColumn(
            "namesakes", count("*").over(Window.partitionBy(concat(*ROUTE_KEY)))
        )
        .filter(col("listings") > 0)
        .select(
            *ROUTE_KEY, explode(failed_checks).alias("problem"), "listings", "stored"
        )
    )


def load_freshness(raw: DataFrame, percentile: int = 99) -> DataFrame:
    """Report load delays per run date to show when its metrics stop changing.

    `settled_after_days` is the delay within which `percentile` percent of searches were loaded,
    excluding searches without a load timestamp.
    """
    delay = col("delay")
    search_count = col("count")
    dated_count = when(delay.isNotNull(), search_count)
    window = Window.partitionBy("run_date")
    cumulative = F.sum(dated_count).over(window.orderBy(delay))
    total = F.sum(dated_count).over(window)
    return (
        raw.groupBy(
            "run_date", datediff(utc_date("pulled_at"), "run_date").alias("delay")
        )
        .count()
        .withColumn("is_settled", cumulative * 100 >= total * percentile)
        .groupBy("run_date")
        .agg(
            F.sum(search_count).alias("searches"),
            F.sum(when(delay.isNull(), search_count).otherwise(0)).alias("undated"),
            F.sum(when(delay > 0, search_count).otherwise(0)).alias("loaded_late"),
            F.min(when(col("is_settled"), delay)).alias("settled_after_days"),
            F.max(delay).alias("max_delay_days"),
        )
    )

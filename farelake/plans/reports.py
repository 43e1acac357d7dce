"""Warehouse reports. They read from the marts, so no payloads are parsed."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from farelake.analytics import booking, charts, network, sketches, time_series
from farelake.operators.keys import latest_date
from farelake.sources.warehouse import Warehouse

ReportFn = Callable[[DataFrame], DataFrame]


def _as_of_latest_run(
    report_fn: Callable[[DataFrame, date | None], DataFrame],
) -> ReportFn:
    return lambda mart: report_fn(mart, latest_date(mart))


_RANKING_REPORTS: dict[str, ReportFn] = {
    "airline_min_price": charts.airline_min_price,
    "approx_fare_quantiles": sketches.approx_fare_quantiles,
    "cheapest_offers": charts.cheapest_offers,
    "cheapest_per_route_today": _as_of_latest_run(charts.cheapest_per_route),
}
_TREND_REPORTS: dict[str, ReportFn] = {
    "advance_purchase_slope": booking.advance_purchase_slope,
    "best_booking_horizon": booking.best_booking_horizon,
    "booking_curve": booking.booking_curve,
    "daily_filled_prices": _as_of_latest_run(time_series.daily_filled_prices),
    "fare_index": time_series.fare_index,
    "fare_volatility": time_series.fare_volatility,
    "flexible_date_savings": _as_of_latest_run(booking.flexible_date_savings),
    "new_low_count": charts.new_low_count,
    "price_movements": charts.price_movements,
    "rolling_horizon_fares": time_series.rolling_horizon_fares,
    "round_trip_fares": network.round_trip_fares,
    "route_price_correlation": time_series.route_price_correlation,
    "top_price_drops": charts.top_price_drops,
}
REPORT_NAMES = sorted([*_RANKING_REPORTS, *_TREND_REPORTS])


def report(warehouse: Warehouse, name: str) -> DataFrame:
    """Build a report listed in `REPORT_NAMES` from the latest published snapshot of its mart."""
    if name in _RANKING_REPORTS:
        return _RANKING_REPORTS[name](warehouse.cheapest_routes.read())
    return _TREND_REPORTS[name](warehouse.price_trends.read())

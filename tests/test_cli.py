from datetime import date

import pytest

from farelake.cli import main
from farelake.sources.landing import to_json_line
from farelake.streaming.fares import FareCalendar
from tests.support import (
    RUN_DATE,
    offer,
    make_raw_df,
    response,
    make_responses_df,
    stored,
    values,
)

RESPONSE_BODY = stored([offer("AA1", 100)])["raw_payload"]
EARLIER_SEARCH = stored([offer("AA1", 120)], run=date(2025, 3, 1))


@pytest.fixture
def run(warehouse):
    """Provide a function that runs a CLI command on the test warehouse and returns its exit code."""
    warehouse_args = [
        "--warehouse",
        warehouse.root.path,
        "--layers",
        *vars(warehouse.layers).values(),
    ]
    return lambda *args: main([*map(str, args), *warehouse_args])


@pytest.fixture
def saved(folder):
    """Provide a function that writes a DataFrame to a new Parquet directory and returns its path."""

    def write_parquet(df):
        path = folder.fresh("input").path
        df.write.parquet(path)
        return path

    return write_parquet


@pytest.fixture
def watching(tmp_path):
    routes_path = tmp_path / "routes.csv"
    routes_path.write_text("origin,destination\nAAA,BBB\nAAA,ELEVEN LONG\n")
    return ["--routes", routes_path, "--horizons", 30]


def test_rejected_batch_returns_nonzero_exit_code(
    spark, warehouse, run, saved, watching
):
    call_log_path = saved(
        make_responses_df(spark, response(1), response(2, route="AAA-ELEVEN LONG"))
    )
    assert (
        run("backfill", "--run-dates", RUN_DATE, "--call-log", call_log_path, *watching)
        == 1
    )
    assert warehouse.scan_raw().isEmpty()


def test_failed_quality_check_returns_nonzero_exit_code(
    spark, warehouse, run, saved, caplog, capsys
):
    assert (
        run("init", "--history", saved(make_raw_df(spark, stored([{"price": 5}])))) == 0
    )
    assert run("publish", "--incremental") == 1
    assert "not_null(stg_flights.airline)" in caplog.text
    assert warehouse.cheapest_routes.read().count() == 1
    assert [run("accept"), run("publish", "--incremental"), run("publish")] == [0, 0, 1]
    assert run("expire", "--grace", 0) == 0
    assert capsys.readouterr().out.count("/version=1/") == 2


def test_loaded_records_and_landed_json_lines_reach_streaming_table(
    spark, folder, warehouse, run, saved
):
    records_df = make_raw_df(spark, EARLIER_SEARCH).selectExpr(
        "*", "1L AS record_id", "1L AS batch_id"
    )
    assert run("load", "--records", saved(records_df)) == 0
    landing_dir = folder / "landing"
    calendar_dir = folder / "calendar"
    make_responses_df(spark, response(1, body=RESPONSE_BODY)).select(
        to_json_line()
    ).write.text(landing_dir.path)
    checkpoint_root = (folder / "progress").path
    assert (
        run(
            "load-landed",
            "--landing",
            landing_dir.path,
            "--checkpoint",
            f"{checkpoint_root}/raw",
        )
        == 0
    )
    path_args = ["--source", warehouse.raw.folder.path, "--output", calendar_dir.path]
    assert (
        main(
            [
                "follow",
                "latest_fares",
                *path_args,
                "--checkpoint",
                f"{checkpoint_root}/calendar",
            ]
        )
        == 0
    )
    assert values(FareCalendar(calendar_dir).read(), "run_date", "min_price_usd") == [
        (RUN_DATE, 100)
    ]


def test_query_command_writes_result(spark, data_dir, folder):
    output_path = (folder / "result").path
    assert (
        main(["query", "check_not_null", "--data", data_dir, "--output", output_path])
        == 0
    )
    assert spark.read.parquet(output_path).count() == 6

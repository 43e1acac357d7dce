from datetime import date

import pytest
from pyspark.errors import PySparkException

from farelake.plans.loading import (
    register_history_archive,
    import_history,
    load_responses,
)
from farelake.schemas import (
    PRICE_TREND_SCHEMA,
    RANKED_OFFER_SCHEMA,
    STORED_SEARCH_SCHEMA,
)
from farelake.sources.warehouse import Layers, Warehouse, resolve_layer_name
from tests.support import (
    RUN_DATE,
    offer,
    make_raw_df,
    response,
    make_responses_df,
    stored,
    values,
)

LATER_RUN_DATE = date(2025, 3, 9)


@pytest.fixture
def filled(spark, warehouse):
    warehouse.init_layers()
    history = [
        stored([offer("AA1", 10)]),
        stored([offer("AA1", 20)], "AAA-bbb", LATER_RUN_DATE),
    ]
    assert import_history(warehouse, make_raw_df(spark, *history)) == 2
    return warehouse


def test_layer_names_are_trimmed_and_default_to_staging():
    assert [resolve_layer_name(name) for name in (" gold ", None, " ")] == [
        "gold",
        "staging",
        "staging",
    ]


def test_init_layers_creates_databases_and_empty_tables(spark, warehouse):
    warehouse.init_layers()
    assert all(
        spark.catalog.databaseExists(name) for name in vars(warehouse.layers).values()
    )
    assert spark.table(warehouse.raw.catalog_name).isEmpty()
    schemas = [
        spark.table(table.catalog_name).schema for table in warehouse.layer_tables
    ]
    assert schemas == [STORED_SEARCH_SCHEMA, RANKED_OFFER_SCHEMA, PRICE_TREND_SCHEMA]


def test_init_layers_registers_existing_data_in_new_catalog(spark, filled):
    reopened = Warehouse(spark, filled.root.path, Layers.private())
    reopened.init_layers()
    assert spark.table(reopened.raw.catalog_name).count() == 2


def test_init_layers_rejects_table_owned_by_another_warehouse(spark, filled, folder):
    with pytest.raises(ValueError, match="already exists"):
        Warehouse(spark, (folder / "other").path, filled.layers).init_layers()
    assert spark.table(filled.raw.catalog_name).count() == 2


def test_history_is_imported_only_once(spark, filled):
    with pytest.raises(ValueError, match="already has a history"):
        import_history(filled, make_raw_df(spark, stored([])))


def test_staging_view_reflects_later_appends_and_supports_strict_mode(spark, filled):
    assert filled.publish_staging().count() == 2
    body = stored([offer("BB1", 30), offer("CC1", "sold out")])["raw_payload"]
    load_responses(
        filled, make_responses_df(spark, response(1, body=body, route="CCC-DDD"))
    )
    assert values(spark.table(filled.staging_view), "price_usd") == [
        (10,),
        (20,),
        (30,),
    ]
    with pytest.raises(PySparkException, match="Malformed"):
        filled.publish_staging(strict=True).collect()


def test_scan_raw_prunes_partitions_and_matches_routes_exactly(filled):
    assert all(
        f"run_date={LATER_RUN_DATE}" in path
        for path in filled.scan_raw([LATER_RUN_DATE]).inputFiles()
    )
    assert values(filled.scan_raw([LATER_RUN_DATE]), "destination") == [("bbb",)]
    assert values(filled.scan_raw(route=("AAA", "BBB")), "run_date") == [(RUN_DATE,)]


@pytest.mark.parametrize("layout", [[], ["run_date"]])
def test_registered_archive_is_read_as_raw_data_and_never_modified(
    spark, warehouse, folder, layout
):
    archive = folder / "archive"
    history = [
        stored([offer("AA1", 10)]),
        stored([offer("AA1", 20)], run=LATER_RUN_DATE),
    ]
    make_raw_df(spark, *history).write.partitionBy(*layout).parquet(archive.path)
    archive_files = sorted(spark.read.parquet(archive.path).inputFiles())
    register_history_archive(warehouse, archive)
    assert sorted(warehouse.publish_staging().inputFiles()) == archive_files

    body = stored([offer("BB1", 30)])["raw_payload"]
    responses_df = make_responses_df(
        spark, response(1, body=body), response(2, body=body, route="C-D")
    )
    assert load_responses(warehouse, responses_df) == 1
    warehouse.init_layers()
    assert values(spark.table(warehouse.staging_view), "price_usd") == [
        (10,),
        (20,),
        (30,),
    ]
    assert values(warehouse.scan_raw([RUN_DATE]), "origin", "source_id") == [
        ("AAA", None),
        ("C", 2),
    ]
    assert sorted(spark.read.parquet(archive.path).inputFiles()) == archive_files
    with pytest.raises(ValueError, match="only be added"):
        warehouse.raw.replace(warehouse.scan_raw())


def test_archive_registration_requires_existing_path_and_uninitialized_warehouse(
    warehouse, folder
):
    with pytest.raises(FileNotFoundError):
        register_history_archive(warehouse, folder / "absent")
    warehouse.init_layers()
    with pytest.raises(ValueError, match="set up already"):
        register_history_archive(warehouse, folder)

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, timedelta
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from farelake.plans.drill import Stopped, fail_before_publish
from farelake.schemas import DATE, LONG, columns
from farelake.sources import keyed_tables
from farelake.sources.folders import ATOMIC_RENAMES_SETTING, Folder
from farelake.sources.scratch import Scratch, materialize, new_scratch_folder
from farelake.sources.tables import ConcurrentWriteError, Table
from farelake.sources.warehouse import Layers
from tests.support import make_df, values

SCHEMA = columns(day=DATE, amount=LONG)
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def rows(spark, *pairs):
    return make_df(spark, SCHEMA, [dict(zip(SCHEMA.names, pair)) for pair in pairs])


@pytest.fixture
def table(spark, folder):
    amounts_table = Table(
        folder / "it's a folder/amounts",
        SCHEMA,
        "day",
        ["amount"],
        Layers.private().mart,
    )
    amounts_table.append(rows(spark, (MONDAY, 1), (TUESDAY, 2)))
    return amounts_table


def read_amounts(table):
    """Return the table's amounts, asserting that file and catalog reads match."""
    amount_rows = values(table.read(), "amount")
    assert amount_rows == values(table.folder.spark.table(table.catalog_name), "amount")
    return [amount for (amount,) in amount_rows]


def test_supports_time_travel_and_incremental_reads(spark, table):
    first_snapshot = table.snapshot()
    assert table.append_if_any(rows(spark, (MONDAY, 3))) == 1
    assert read_amounts(table) == [1, 2, 3]
    assert values(table.read(first_snapshot, dates=[MONDAY])) == [(MONDAY, 1)]
    assert values(table.read(after_version=first_snapshot.version)) == [(MONDAY, 3)]


def test_replace_dates_overwrites_or_clears_only_given_partitions(spark, table):
    table.replace_dates(
        table.read(dates=[MONDAY]).withColumn("amount", lit(9)), [MONDAY]
    )
    assert read_amounts(table) == [2, 9]
    assert table.replace_dates(rows(spark), [TUESDAY]).dates == [MONDAY]
    assert read_amounts(table) == [9]
    deleted_paths = [
        path.split("/amounts/")[1] for path in table.expire(timedelta(0)).deleted
    ]
    assert deleted_paths == [f"version=1/day={MONDAY}", f"version=1/day={TUESDAY}"]
    assert read_amounts(table) == [9]


def test_replace_is_atomic_for_sql_readers(spark, table, monkeypatch):
    observed_states = []
    original_sql = type(spark).sql

    def run_sql_and_record_state(session, statement):
        result = original_sql(session, statement)
        observed_states.append(values(spark.table(table.catalog_name)))
        return result

    pre_replace_df = spark.table(table.catalog_name)
    monkeypatch.setattr(type(spark), "sql", run_sql_and_record_state)
    table.replace(rows(spark, (MONDAY, 7), (MONDAY, 8)))
    assert observed_states == [[(MONDAY, 1), (TUESDAY, 2)]] * (
        len(observed_states) - 1
    ) + [[(MONDAY, 7), (MONDAY, 8)]]
    assert values(pre_replace_df) == observed_states[0]


def test_expire_retains_current_and_recent_data_and_only_reports_data_from_other_runs(
    spark, table
):
    later_run_table = Table(table.folder, SCHEMA, "day", ["amount"], table.database)
    for amount in (3, 4):
        later_run_table.replace(rows(spark, (MONDAY, amount)))
    with pytest.raises(Stopped):
        replace(later_run_table, audit=fail_before_publish("amounts")).append(
            rows(spark, (MONDAY, 5))
        )
    assert later_run_table.expire(timedelta(hours=1)) == ([], [])
    assert table.stored().count() == 5

    deleted_paths, reported_paths = later_run_table.expire(timedelta(0))
    assert (len(deleted_paths), len(reported_paths)) == (2, 2) and all(
        "version=1/" in path for path in reported_paths
    )
    assert values(table.stored(), "amount") == [(1,), (2,), (4,)] and read_amounts(
        table
    ) == [4]
    assert later_run_table.expire(timedelta(0)) == ([], reported_paths)


def test_expire_supports_unpartitioned_tables(spark, folder):
    unpartitioned_table = Table(folder / "plain", SCHEMA)
    for amount in (1, 2):
        unpartitioned_table.replace(rows(spark, (MONDAY, amount)))
    assert unpartitioned_table.expire(
        timedelta(0)
    ).deleted and unpartitioned_table.expire(timedelta(0)) == ([], [])
    assert (
        values(unpartitioned_table.stored(), "amount")
        == values(unpartitioned_table.read(), "amount")
        == [(2,)]
    )


def test_commit_does_not_list_or_record_all_previous_versions(
    spark, table, monkeypatch
):
    listed_folders, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda f, *args: listed_folders.append(f.name) or original_names(f, *args),
    )
    for amount in range(3, 9):
        latest_snapshot = table.append(
            rows(spark, ((MONDAY, TUESDAY)[amount % 2], amount))
        )
    assert latest_snapshot.spans == {
        f"day={MONDAY}": (1, 7, 4),
        f"day={TUESDAY}": (1, 6, 4),
    }
    assert read_amounts(table) == list(range(1, 9))
    assert all(name.startswith("_draft") for name in listed_folders)


def test_rejects_file_system_without_atomic_renames(spark, table):
    spark.conf.set(ATOMIC_RENAMES_SETTING, "hdfs")
    try:
        with pytest.raises(ValueError, match="atomic folder renames"):
            table.append(rows(spark, (MONDAY, 3)))
    finally:
        spark.conf.unset(ATOMIC_RENAMES_SETTING)


def test_revise_writes_only_deltas_until_partition_is_compacted(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "MAX_WRITES_PER_DATE", 4)
    table_args = folder / "keyed", SCHEMA, "day", ["amount"], Layers.private().mart
    keyed_table = keyed_tables.KeyedTable(*table_args, key=SCHEMA.names)
    keyed_table.replace(rows(spark, (MONDAY, 1), (MONDAY, 2), (TUESDAY, 9)))

    def revise_and_read(*target_amounts):
        monday_df = rows(spark, (MONDAY, 0)).select("day")
        keyed_table.revise(
            monday_df,
            lambda _: rows(spark, *((MONDAY, amount) for amount in target_amounts)),
        )
        return read_amounts(keyed_table)

    assert revise_and_read(2, 3) == [2, 3, 9]
    assert values(keyed_table.stored().filter("version = 2"), "amount") == [(1,), (3,)]
    assert revise_and_read(1, 2) == [1, 2, 9]
    assert revise_and_read(1) == [1, 9]
    assert keyed_table.snapshot().spans == {
        f"day={MONDAY}": (5, 5, 1),
        f"day={TUESDAY}": (1, 1, 1),
    }


def test_progress_is_committed_with_rows_and_carried_forward(spark, table):
    table.append(rows(spark, (MONDAY, 3)), progress=0)
    assert table.append(rows(spark)).progress == 0


def test_failed_write_or_audit_leaves_table_unchanged(spark, table):
    failing_expr = when(col("amount") == 2, raise_error("lost")).otherwise(
        col("amount")
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(table.read().withColumn("amount", failing_expr))
    with pytest.raises(Stopped):
        replace(table, audit=fail_before_publish("amounts")).replace(
            rows(spark, (MONDAY, 5))
        )
    assert read_amounts(table) == [1, 2]


def test_rejects_rows_with_null_partition_date(spark, table):
    with pytest.raises(ValueError, match="day"):
        table.append(rows(spark, (None, 3)))
    assert read_amounts(table) == [1, 2]


def test_writer_with_stale_snapshot_cannot_commit(spark, table):
    stale_snapshot = table.snapshot()
    table.append(rows(spark, (MONDAY, 3)), stale_snapshot)
    with pytest.raises(ConcurrentWriteError):
        table.append(rows(spark, (MONDAY, 4)), stale_snapshot)
    assert read_amounts(table) == [1, 2, 3]


def test_concurrent_blind_appends_all_commit(spark, table):
    commit_barrier = Barrier(4)
    concurrent_table = replace(table, audit=lambda name, draft: commit_barrier.wait())
    with ThreadPoolExecutor(commit_barrier.parties) as pool:
        snapshots = pool.map(
            lambda amount: concurrent_table.append(rows(spark, (MONDAY, amount))),
            range(3, 7),
        )
        assert sorted(snapshot.version for snapshot in snapshots) == [2, 3, 4, 5]
    assert read_amounts(table) == [1, 2, 3, 4, 5, 6]


def test_append_if_any_skips_commit_for_empty_input(spark, table):
    assert table.append_if_any(rows(spark)) == 0 and table.snapshot().version == 1


def test_exactly_one_concurrent_rename_succeeds(folder):
    start_barrier = Barrier(6)

    def try_rename(target):
        draft = folder.fresh("_draft")
        draft.write_text("owner", draft.path)
        start_barrier.wait()
        renamed = draft.rename_if_free(target)
        return renamed, (target if renamed else draft).read_text("owner") == draft.path

    with ThreadPoolExecutor(start_barrier.parties) as pool:
        for attempt in range(25):
            outcomes = pool.map(
                try_rename, [folder / f"version={attempt}"] * start_barrier.parties
            )
            assert sorted(outcomes) == [(False, True)] * 5 + [(True, True)]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_context_deletes_only_its_own_files(spark):
    external_df = materialize(spark.range(3))
    with Scratch() as scratch:
        files = scratch.materialize(external_df).inputFiles()
        scratch.release(external_df)
    assert external_df.count() == 3 and not any(
        Folder(spark, path).exists() for path in files
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "rows")

"""Tests for serving tables and the tick table, backed by the filesystem or an embedded database."""

from __future__ import annotations

import math
import uuid

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, raise_error, when

from tests.compare import get_physical_plan, to_sorted_tuples
from tests.rows import parse_utc, make_ticks_df
from tickweave.operators.columns import MissingColumnsError
from tickweave.operators.ticks import TickTimeRanges
from tickweave.settings import MissingSettingsError, session_settings
from tickweave.sources.database import Database, embedded_settings
from tickweave.sources.files import create_local_dataframe, read_table
from tickweave.sources.serving import CRYPTO_SUMMARY, SnapshotTable, open_store

NUMBERS = SnapshotTable("numbers", "amount double, note string")
METRICS_SCHEMA = "symbol string, metric_type string, metric_value double"


@pytest.fixture
def database_settings(spark):
    return embedded_settings(spark, uuid.uuid4().hex)


@pytest.fixture
def database(spark, database_settings):
    return Database.from_settings(spark, database_settings)


@pytest.fixture(params=["folder", "database"])
def settings(request, database_settings, tmp_path):
    return (
        {"serving.folder": str(tmp_path)}
        if request.param == "folder"
        else database_settings
    )


@pytest.fixture
def machine_in_new_york(spark):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("America/New_York"))
    yield
    timezone_class.setDefault(original_timezone)


def test_replace_is_idempotent_and_preserves_schema(spark, settings):
    store = open_store(spark, settings)
    assert store.read(NUMBERS).collect() == []
    store.replace(
        NUMBERS, create_local_dataframe(spark, [(1.0, "old")], NUMBERS.schema)
    )
    for _ in range(2):
        store.replace(
            SnapshotTable("numbers", "amount int"),
            create_local_dataframe(spark, [(2,), (2,)], "amount int"),
        )
    assert store.read(NUMBERS).dtypes == [("amount", "double"), ("note", "string")]
    assert to_sorted_tuples(store.read(NUMBERS)) == [(2.0, None), (2.0, None)]


def test_replace_rejects_unknown_columns_before_deleting_rows(spark, settings):
    store = open_store(spark, settings)
    store.replace(
        NUMBERS, create_local_dataframe(spark, [(1.0, "old")], NUMBERS.schema)
    )
    with pytest.raises(MissingColumnsError, match="surplus"):
        store.replace(
            NUMBERS, create_local_dataframe(spark, [(2.0,)], "surplus double")
        )
    assert to_sorted_tuples(store.read(NUMBERS)) == [(1.0, "old")]


def test_failed_replace_preserves_rows_and_empty_replace_preserves_schema(
    spark, settings
):
    store = open_store(spark, settings)
    assert not store.exists(NUMBERS)
    store.replace(
        NUMBERS, create_local_dataframe(spark, [(1.0, "old")], NUMBERS.schema)
    )
    failing_amount = (
        when(col("id") < 3, col("id"))
        .otherwise(raise_error("failed on purpose"))
        .alias("amount")
    )
    with pytest.raises(Exception, match="failed on purpose"):
        store.replace(NUMBERS, spark.range(4, numPartitions=4).select(failing_amount))
    assert to_sorted_tuples(store.read(NUMBERS)) == [(1.0, "old")]
    assert to_sorted_tuples(
        store.replace(NUMBERS, store.read(NUMBERS).withColumn("amount", lit(2)))
    ) == [(2.0, "old")]
    assert (
        store.replace(
            NUMBERS, create_local_dataframe(spark, [], "amount int")
        ).collect()
        == []
    )
    assert store.exists(NUMBERS) and store.read(NUMBERS).columns == ["amount", "note"]


def test_setting_overrides_table_name(spark, settings):
    store_with_override = open_store(spark, settings | {"table.numbers": "figures"})
    store_with_override.replace(
        NUMBERS, create_local_dataframe(spark, [(1,)], "amount int")
    )
    store = open_store(spark, settings)
    assert store.read(NUMBERS).count() == 0
    assert store.read(SnapshotTable("figures", NUMBERS.schema)).count() == 1


def test_append_refresh_keeps_history_and_inserts_only_missing_rows_on_rerun(
    spark, settings
):
    store = open_store(spark, settings)
    store.append_refresh(
        CRYPTO_SUMMARY,
        create_local_dataframe(spark, [("A", "m", 1.0)], METRICS_SCHEMA),
        parse_utc("2026-01-14 23:55"),
    )
    store.append_refresh(
        CRYPTO_SUMMARY,
        create_local_dataframe(spark, [("A", "m", 2.0)], METRICS_SCHEMA),
        parse_utc("00:00"),
    )
    store.append_refresh(
        CRYPTO_SUMMARY,
        create_local_dataframe(
            spark, [("A", "m", 9.0), ("B", "m", 3.0)], METRICS_SCHEMA
        ),
        parse_utc("00:00"),
    )
    summary_df = store.read_summary(CRYPTO_SUMMARY)
    assert to_sorted_tuples(
        summary_df.filter("created_at IS NOT NULL").select("metric_value")
    ) == [(1.0,), (2.0,), (3.0,)]
    assert store.read_refresh(CRYPTO_SUMMARY, parse_utc("00:00")).count() == 2


def test_open_store_error_lists_missing_settings(spark):
    with pytest.raises(MissingSettingsError, match="serving.folder"):
        open_store(spark, {})
    # Placeholder URL; no connection is attempted.
    with pytest.raises(
        MissingSettingsError, match="jdbc.user, spark.tickweave.jdbc.password"
    ):
        open_store(spark, {"jdbc.url": "jdbc:postgresql://db.invalid/markets"})


def test_settings_are_read_from_session_config(spark, configure):
    configure("spark.tickweave.table.numbers", "figures")
    assert session_settings(spark)["table.numbers"] == "figures"


@pytest.mark.parametrize("write", [Database.append, Database.replace])
def test_task_retry_does_not_duplicate_rows(spark, database, monkeypatch, write):
    database.define("numbers", NUMBERS.schema)
    original_save = DataFrameWriter.save
    pending_retries = [1]

    def save_with_retry(writer: DataFrameWriter) -> None:
        for _ in range(1 + len(pending_retries)):
            original_save(writer)
        pending_retries.clear()

    monkeypatch.setattr(DataFrameWriter, "save", save_with_retry)
    write(
        database,
        create_local_dataframe(spark, [(1.0, "twin"), (1.0, "twin")], NUMBERS.schema),
        "numbers",
    )
    assert to_sorted_tuples(database.read("numbers")) == [(1.0, "twin")] * 2
    assert to_sorted_tuples(
        database.read("sys.systables").filter("tabletype = 'T'").select("tablename")
    ) == [("NUMBERS",)]


def test_multi_day_lookup_pushes_down_type_filter_and_skips_largest_gaps(
    spark, tiny_data
):
    times = ["2020-01-01 00:00", *(f"2026-01-{day:02} 10:00" for day in range(1, 30))]
    range_predicate = TickTimeRanges.of(
        make_ticks_df(spark, *(("A", "index", 1.0, time) for time in times))
    ).cover()
    assert "GreaterThanOrEqual(type,index)" in get_physical_plan(
        read_table(spark, tiny_data, "price_ticks").filter(range_predicate)
    )
    candidates_df = make_ticks_df(
        spark, *(("B", "index", 1.0, time) for time in ["2023-01-01 00:00", *times])
    )
    assert candidates_df.filter(range_predicate).count() == len(times)

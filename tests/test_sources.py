"""Tests for partitioned sources, CSV archives, time-partitioned tables, Kafka topics and scratch directories."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows, to_sorted_tuples
from tests.rows import parse_utc, make_quote, make_transaction
from tickweave import schemas
from tickweave.functions.clock import HOUR, DayRange
from tickweave.operators.bars import parse_bars
from tickweave.operators.columns import deduplicate_by_key
from tickweave.operators.feeds import decode_quotes
from tickweave.settings import MissingSettingsError
from tickweave.sources import periods, topics
from tickweave.sources.archives import (
    ArchiveSelection,
    read_archives,
    write_archive_tree,
)
from tickweave.sources.blocks import read_blocks
from tickweave.sources.files import create_local_dataframe, read_table
from tickweave.sources.filesystem import list_child_names, exists
from tickweave.sources.periods import TimePartitionedTable
from tickweave.sources.transactions import (
    read_transactions,
    write_date_folders,
    write_transaction_tree,
)
from tickweave.workspace import (
    materialize,
    create_scratch_dir,
    scratch_scope,
    get_shared_dir,
)

EVENTS_SCHEMA = "time timestamp, value int"


@pytest.fixture
def tree(spark, tmp_path):
    rows = [make_transaction(f"2026-01-0{day} 10:00") for day in (1, 2, 4, 5)]
    rows += [
        make_transaction("2026-01-01 10:00", folder="2026-01-04 00:00"),
        make_transaction("2026-01-02 10:00", chain="eth"),
    ]
    write_transaction_tree(
        create_local_dataframe(spark, rows, schemas.TRANSACTIONS),
        str(tmp_path / "tree"),
    )
    return str(tmp_path / "tree")


def test_read_transactions_prunes_partitions_outside_date_range(spark, tree):
    transactions_df = read_transactions(
        spark, tree, "btc", DayRange(date(2026, 1, 2), 3)
    )
    assert {Path(file).parent.name for file in transactions_df.inputFiles()} == {
        "s3_date=2026-01-02",
        "s3_date=2026-01-04",
    }
    days_df = transactions_df.select("chain", F.day("s3_date"), F.day("date"))
    assert to_sorted_tuples(days_df) == [("btc", 2, 2), ("btc", 4, 1), ("btc", 4, 4)]


def test_date_partition_sets_delivery_date_without_overriding_row_date(spark, tmp_path):
    late_row = make_transaction("2026-01-01 10:00", folder="2026-01-03 00:00")
    null_date_row = list(make_transaction("2026-01-02 10:00"))
    null_date_row[3] = None
    source_df = create_local_dataframe(
        spark,
        [make_transaction("2026-01-01 10:00"), late_row, null_date_row],
        schemas.TRANSACTIONS,
    )
    write_date_folders(source_df, f"{tmp_path}/source")
    # Corrupt an out-of-range partition to verify that it is never read.
    next(tmp_path.glob("source/date=2026-01-01/*.parquet")).write_text("not Parquet")
    actual_df = read_transactions(
        spark, f"{tmp_path}/source", "btc", DayRange(date(2026, 1, 2), 30)
    )
    assert to_sorted_tuples(
        actual_df.select("chain", F.day("s3_date"), F.day("date"))
    ) == [("btc", 2, None), ("btc", 3, 1)]
    assert (
        read_transactions(
            spark, f"{tmp_path}/source", "btc", DayRange(date(2025, 1, 1), 3)
        ).collect()
        == []
    )


def test_missing_partitions_and_chains_return_no_rows(spark, tree):
    assert (
        read_transactions(spark, tree, "btc", DayRange(date(2025, 1, 1), 9)).collect()
        == []
    )
    assert read_transactions(spark, tree, "ltc").collect() == []
    assert read_transactions(spark, tree, "btc").count() == 5


def test_read_transactions_raises_on_empty_directory(spark, tmp_path):
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        read_transactions(spark, str(tmp_path), "btc")


def test_read_blocks_casts_fields_and_nulls_malformed_values(spark, tmp_path):
    # The second and third records are intentionally malformed.
    lines = [
        "event_time,day,height,n_tx,size",
        "2026-01-15 10:00:00, 2026-01-15 ,7,+8,9",
    ]
    lines += ['never,2026-02-30,"1,204",,x', "x"]
    (tmp_path / "blocks.csv").write_text("\r\n".join(lines))
    valid_row = (parse_utc("10:00"), date(2026, 1, 15), 7, 8, 9)
    assert to_sorted_tuples(read_blocks(spark, str(tmp_path))) == [
        (None,) * 5,
        (None,) * 5,
        valid_row,
    ]


def test_downloaded_archives_are_selected_by_file_name(spark, tmp_path):
    def make_csv_line(time: str, close: int, units_per_second: int = 1000) -> str:
        return f"{int(parse_utc(time).timestamp()) * units_per_second},1,2,0.5,{close},10,0,20,3,4,5,0\n"

    (tmp_path / "nested").mkdir()
    (tmp_path / "nested/AAAUSDT-1h-2026-01.csv").write_text(
        make_csv_line("10:00", 1)
        + make_csv_line("10:00", 2, units_per_second=1_000_000)
    )
    (tmp_path / "AAAUSDT-1h-2025-10.csv").write_text(
        "open_time,open\n" + make_csv_line("2025-10-01 00:00", 3)
    )
    (tmp_path / "AAAUSDT-1d-2026-01.csv").write_text(make_csv_line("00:00", 4))
    (tmp_path / "BBB-X-1h-2026-01.csv").write_text(make_csv_line("10:00", 5))

    def read_close_prices(selection: ArchiveSelection) -> list[tuple]:
        return to_sorted_tuples(
            parse_bars(read_archives(spark, str(tmp_path), "1h", selection)).select(
                "symbol", "close"
            )
        )

    assert read_close_prices(ArchiveSelection()) == [
        ("AAAUSDT", 1.0),
        ("AAAUSDT", 3.0),
        ("BBB-X", 5.0),
    ]
    assert read_close_prices(ArchiveSelection(["AAAUSDT"], "2025-11", "2026-03")) == [
        ("AAAUSDT", 1.0)
    ]


@pytest.mark.parametrize("larger", ["2025-12", "2026-01"])
def test_keeps_bar_from_earliest_archive_regardless_of_size_and_skips_unselected_files(
    spark, tmp_path, larger
):
    for month, close in (("2025-12", 111), ("2026-01", 222)):
        line = f"{int(parse_utc('2026-01-01 00:00').timestamp()) * 1000},1,2,0.5,{close},10,0,20,3,4,5,0\n"
        (tmp_path / f"AAAUSDT-1h-{month}.csv").write_text(
            line * (500 if month == larger else 1)
        )
    (tmp_path / "BBBUSDT-1h-2026-01.csv.gz").write_text("corrupted on purpose")
    bars_df = parse_bars(
        read_archives(spark, str(tmp_path), "1h", ArchiveSelection(["AAAUSDT"]))
    )
    assert to_sorted_tuples(bars_df.select("close")) == [(111.0,)]


def test_partitioned_archive_round_trip_returns_selected_rows(
    spark, awkward_data, tmp_path
):
    klines_df = read_table(spark, awkward_data, "kline_rows")
    write_archive_tree(klines_df, str(tmp_path))
    symbols = ["BTCUSDT ", 'a,"b"', ""]
    actual_df = read_archives(
        spark, str(tmp_path), "1h", ArchiveSelection(symbols, "2024-01", "2025-12")
    )
    expected_df = klines_df.filter(col("symbol").isin(symbols)).filter(
        "bar_interval = '1h' AND archive_month = '2025-12'"
    )
    assert_same_rows(
        actual_df.select(*klines_df.columns).fillna(""), expected_df.fillna("")
    )


def test_partitioned_table_overwrites_only_partitions_in_input(spark, tmp_path):
    table = TimePartitionedTable(spark, str(tmp_path), EVENTS_SCHEMA, "time")
    assert table.read().collect() == []
    table.replace_folders(
        create_local_dataframe(
            spark,
            [(parse_utc("2026-01-14 23:59"), 1), (parse_utc("00:00"), 2)],
            EVENTS_SCHEMA,
        )
    )
    original_files = set(tmp_path.glob("period_1d=2026-01-14/*"))
    table.replace_folders(
        create_local_dataframe(spark, [(parse_utc("12:00"), 3)], EVENTS_SCHEMA)
    )
    assert (
        original_files
        and set(tmp_path.glob("period_1d=2026-01-14/*")) == original_files
    )
    assert to_sorted_tuples(table.read().select("value")) == [(1,), (3,)]
    assert to_sorted_tuples(table.read_from(parse_utc("13:00")).select("value")) == [
        (3,)
    ]


def test_hourly_partitioning_supports_extreme_timestamps(spark, tmp_path):
    times = [
        parse_utc("0001-01-01 00:00"),
        parse_utc("11:59"),
        parse_utc("12:00"),
        parse_utc("9999-12-31 23:59"),
    ]
    table = TimePartitionedTable(spark, str(tmp_path), EVENTS_SCHEMA, "time", HOUR)
    table.append(create_local_dataframe(spark, zip(times, range(4)), EVENTS_SCHEMA))
    assert table.read().count() == len(table.periods()) == 4
    assert to_sorted_tuples(table.read_from(parse_utc("12:30")).select("value")) == [
        (2,),
        (3,),
    ]


def test_compaction_merges_loads_of_past_days_and_tolerates_interruption(
    spark, tmp_path, monkeypatch
):
    table = TimePartitionedTable(spark, str(tmp_path), EVENTS_SCHEMA, "time")

    def append_compact_and_count_loads(value: int) -> list[int]:
        table.append(
            create_local_dataframe(
                spark,
                [(parse_utc("2026-01-14 10:00"), value), (parse_utc("10:00"), -value)],
                EVENTS_SCHEMA,
            )
        )
        table.compact(before=parse_utc("10:00"))
        assert sorted(row.value for row in table.read().collect()) == [
            *range(-value, 0),
            *range(1, value + 1),
        ]
        return [
            len(list(partition_dir.glob("load=*")))
            for partition_dir in sorted(tmp_path.glob("period_*"))
        ]

    assert append_compact_and_count_loads(1) == [1, 1]
    with monkeypatch.context() as patch:
        patch.setattr(periods, "remove_folder", lambda *_: None)
        assert append_compact_and_count_loads(2) == [3, 2]
    assert append_compact_and_count_loads(3) == [1, 3]
    monkeypatch.setattr(periods, "_RUN", "another-process")
    assert append_compact_and_count_loads(4) == [2, 4]


def test_messages_round_trip_through_kafka_records(spark):
    messages_df = create_local_dataframe(
        spark, [("港", '{"symbol":"港"}')], "symbol string, payload string"
    )
    kafka_metadata = {
        "partition": lit(0),
        "offset": lit(4),
        "timestamp": lit(parse_utc("10:00")),
    }
    consumed_df = topics.from_kafka_records(
        topics.to_kafka_records(messages_df).withColumns(kafka_metadata)
    )
    assert to_sorted_tuples(consumed_df.drop("arrival")) == [
        (4, parse_utc("10:00"), '{"symbol":"港"}')
    ]


def test_deduplication_keeps_earliest_record_across_partitions_regardless_of_offset(
    spark,
):
    rows = [
        (0, *make_quote(7, "10:01", "A", 2.0, "10:00")),
        (1, *make_quote(900, "10:00", "A", 1.0, "10:00")),
    ]
    records_df = create_local_dataframe(
        spark, rows, "partition int, offset long, timestamp timestamp, value string"
    )
    messages_df = topics.from_kafka_records(records_df)
    assert (
        deduplicate_by_key(
            decode_quotes(messages_df), schemas.TICK_KEY, "arrival"
        ).first()["avg_price"]
        == 1.0
    )


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        get_shared_dir(spark).removeprefix("file:") in file for file in files
    )


def test_scratch_scope_removes_only_dirs_created_in_scope(spark):
    existing_dir = create_scratch_dir(spark, "test")
    with scratch_scope(spark):
        scoped_dir = create_scratch_dir(spark, "test")
    assert [
        exists(spark, path)
        for path in (existing_dir, scoped_dir, create_scratch_dir(spark, "test"))
    ] == [True, False, True]


def test_shared_dir_must_be_configured_on_cluster():
    def make_cluster_session(settings: dict[str, str]) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_shared_dir(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(MissingSettingsError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))


def test_scratch_dirs_are_unique_and_empty(spark):
    first_dir, second_dir = (create_scratch_dir(spark, "test") for _ in range(2))
    assert first_dir != second_dir
    assert list_child_names(spark, first_dir, "*") == []

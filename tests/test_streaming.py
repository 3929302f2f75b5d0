"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.awkward import write_table
from tests.compare import assert_same_rows, to_records, run_sql, to_sorted_tuples
from tests.rows import parse_utc, make_quote, make_ticks_df, make_transaction
from tests.streams import (
    FileStreamSource,
    split_in_order,
    run_with_crash_recovery,
    split_out_of_order,
)
from tickweave import schemas
from tickweave.functions.clock import HOUR, DayRange
from tickweave.queries import chain, chain_sql, feeds, feeds_sql, streams_sql
from tickweave.queries.inputs import read_default_chain_transactions
from tickweave.sources.files import create_local_dataframe, read_table
from tickweave.sources.periods import LayeredTable
from tickweave.streaming import tick_tables
from tickweave.streaming.chain_tables import (
    ChainAlerts,
    DailySummaryTable,
    chain_bar_table,
)
from tickweave.streaming.closed_hours import ClosedHourSummary
from tickweave.streaming.jobs import StreamJob, drain_streams
from tickweave.streaming.ledger import forecast_ledger
from tickweave.streaming.quotes import AsReceivedSummary, QuoteDeduplicator
from tickweave.streaming.replay import ReplaySource, replay

TICK_TABLES = {
    "symbols": (
        lambda ticks_df, assets_df, path: tick_tables.symbol_summary_table(
            ticks_df, path
        ),
        streams_sql.SYMBOL_SUMMARY,
    ),
    "groups": (tick_tables.group_summary_table, streams_sql.GROUP_SUMMARY),
    "bars": (
        lambda ticks_df, assets_df, path: tick_tables.bar_table(ticks_df, path),
        streams_sql.FIVE_MINUTE_BARS,
    ),
    "days": (
        lambda ticks_df, assets_df, path: tick_tables.daily_price_table(ticks_df, path),
        streams_sql.DAILY_PRICES,
    ),
}


@pytest.mark.parametrize("name", TICK_TABLES)
def test_tick_tables_handle_out_of_order_ticks(spark, awkward_data, tmp_path, name):
    table_factory, reference_sql = TICK_TABLES[name]
    ticks_df = read_table(spark, awkward_data, "price_ticks")
    source = FileStreamSource(ticks_df, tmp_path / "inbox")

    def make_table():
        return table_factory(
            source.stream,
            read_table(spark, awkward_data, "asset_meta"),
            str(tmp_path / "table"),
        )

    run_with_crash_recovery(
        source, split_out_of_order(ticks_df), lambda: make_table().job()
    )
    assert_same_rows(make_table().read(), run_sql(awkward_data, reference_sql))


def test_summary_windows_span_midnight_without_rewriting_other_days(spark, tmp_path):
    source = FileStreamSource(make_ticks_df(spark), tmp_path / "inbox")
    table = tick_tables.symbol_summary_table(source.stream, str(tmp_path / "table"))
    query = table.job().start()

    def ingest_and_get_counts(*times: str) -> dict:
        source.deliver(
            make_ticks_df(
                spark, *(("A", "crypto", 1.0, time) for time in times)
            ).coalesce(1)
        )
        query.processAllAvailable()
        return dict(to_sorted_tuples(table.read().select("summary_time", "tick_count")))

    try:
        ingest_and_get_counts("2026-01-02 12:00")
        ingest_and_get_counts("2026-01-10 12:00", "2026-01-14 23:50")
        original_files = set(tmp_path.glob("table/current/*2026-01-10*/*"))
        assert ingest_and_get_counts("00:10")[parse_utc("00:15")] == 2
        counts = ingest_and_get_counts("2026-01-14 23:55")
    finally:
        query.stop()
    assert [
        counts[parse_utc(time)]
        for time in ("2026-01-14 23:55", "00:00", "00:15", "00:55", "01:10")
    ] == [1, 2, 3, 2, 1]
    assert sum(counts.values()) == 5 * 12
    assert (
        original_files
        and set(tmp_path.glob("table/current/*2026-01-10*/*")) == original_files
    )


def test_per_batch_io_does_not_grow_during_day(spark, tmp_path):
    table = tick_tables.symbol_summary_table(make_ticks_df(spark), str(tmp_path))
    written_row_counts = []
    for hour in range(8):
        existing_files = set(tmp_path.rglob("*.parquet"))
        # Corrupt partitions outside the lookback window so the merge fails if it reads them.
        for file in tmp_path.glob(f"*/*_{hour - 2:02}/**/*.parquet"):
            file.write_text("not Parquet")
        table.merge(
            make_ticks_df(
                spark,
                *(
                    ("A", "crypto", 1.0, f"{hour:02}:{minute}")
                    for minute in (10, 30, 50)
                ),
            ),
            hour,
        )
        written_row_counts.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in set(tmp_path.rglob("*.parquet")) - existing_files
            )
        )
    assert len(set(written_row_counts[1:])) == 1


def test_hourly_partial_aggregates_are_compacted_into_two_files(spark, tmp_path):
    table = tick_tables.bar_table(make_ticks_df(spark), str(tmp_path))
    for batch_id in (0, 1, 2, 2, 3):
        table.merge(
            make_ticks_df(spark, ("A", "crypto", 5.0 - batch_id, f"10:0{batch_id}")),
            batch_id,
        )
    assert to_sorted_tuples(
        table.read().select("open", "high", "low", "close", "tick_count")
    ) == [(5, 5, 2, 2, 4)]
    assert [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("partials/period*/**/*.parquet")
    ] == [1, 1]
    assert [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("partials/month*/**/*.parquet")
    ] == [1]


def test_backlog_is_partitioned_by_month_and_late_ticks_update_only_affected_hours(
    spark, tmp_path
):
    def make_batch(*times: str) -> DataFrame:
        return make_ticks_df(spark, *(("A", "crypto", 1.0, time) for time in times))

    table = tick_tables.symbol_summary_table(make_batch(), str(tmp_path))
    backlog = [
        f"2025-{month}-{day} 10:00" for month in (11, 12) for day in range(10, 20)
    ] + ["2025-12-31 23:50"]
    for _ in range(2):
        table.merge(make_batch(*backlog), 0)
    base_files = set(tmp_path.rglob("*.parquet"))
    month_partitions = {"month=2025-11", "month=2025-12", "month=2026-01"}
    assert {
        partition_dir.name for partition_dir in tmp_path.glob("current/*=*")
    } == month_partitions

    # January already has results, but this batch writes its first partial aggregates.
    for _ in range(2):
        table.merge(make_batch("2025-11-10 10:20", "2026-01-01 00:05"), 1)
    hour_partitions = {
        f"period_1h={hour}"
        for hour in ("2025-11-10_10", "2025-11-10_11", "2026-01-01_00", "2026-01-01_01")
    }
    assert {
        partition_dir.name for partition_dir in tmp_path.glob("current/*=*")
    } == month_partitions | hour_partitions
    assert base_files <= set(tmp_path.rglob("*.parquet"))
    rows = to_sorted_tuples(table.read().select("summary_time", "tick_count"))
    counts = dict(rows)
    assert len(counts) == len(rows) and sum(counts.values()) == 12 * (len(backlog) + 2)
    times = (
        "2025-11-10 10:20",
        "2025-11-10 11:00",
        "2025-11-11 11:00",
        "2026-01-01 00:05",
        "2026-01-01 00:10",
    )
    assert [counts[parse_utc(time)] for time in times] == [1, 2, 1, 1, 2]


def test_reading_hour_from_monthly_base_layer_pushes_down_time_filter(
    spark, tmp_path, capsys
):
    table = LayeredTable(spark, str(tmp_path), "t timestamp", "t", HOUR)
    times = [parse_utc("09:59"), parse_utc("10:00"), parse_utc("11:00")]
    hour_starts = [int(time.timestamp()) // HOUR * HOUR for time in times]
    table.store(
        create_local_dataframe(spark, [(time,) for time in times], table.schema),
        hour_starts,
        0,
    )
    hour_df = table.read_opening([hour_starts[1]], 1)
    hour_df.explain("formatted")
    assert "GreaterThanOrEqual(t," in capsys.readouterr().out and to_sorted_tuples(
        hour_df
    ) == [(times[1],)]
    assert table.read_opening(hour_starts, 0).isEmpty()


def test_partition_written_before_monthly_base_layer_accepts_updates(spark, tmp_path):
    table_args = (spark, str(tmp_path), "t timestamp, revision int", "t", HOUR)
    for batch_id, use_monthly_base in enumerate([False, True]):
        table = LayeredTable(*table_args, opens_months=use_monthly_base)
        table.store(
            create_local_dataframe(
                spark, [(parse_utc("10:00"), batch_id)], table.schema
            ),
            [int(parse_utc("10:00").timestamp())],
            batch_id,
        )
    assert to_sorted_tuples(table.read_latest()) == [(parse_utc("10:00"), 1)]


def test_closed_windows_are_emitted_once_and_clock_skew_does_not_drop_valid_ticks(
    spark, tmp_path
):
    def make_batch(*ticks: tuple[str, str]) -> DataFrame:
        rows = [
            (
                0,
                parse_utc(arrival_time),
                "A",
                "crypto",
                1.0,
                parse_utc(event_time),
                None,
            )
            for event_time, arrival_time in ticks
        ]
        return create_local_dataframe(spark, rows, schemas.TICK_ARRIVALS)

    source = FileStreamSource(make_batch(), tmp_path / "inbox")
    summary = ClosedHourSummary(spark, str(tmp_path))
    batches = [
        make_batch(
            ("10:01", "10:01"), ("2027-01-15 10:00", "10:02"), ("10:12", "10:12")
        ),
        make_batch(("10:04", "10:14"), ("10:17", "10:16")),
        make_batch(("10:02", "10:20"), ("10:26", "10:26")),
    ]
    run_with_crash_recovery(source, batches, lambda: summary.job(source.stream))
    summary.drain(source.stream)
    counts = to_sorted_tuples(summary.read().select("summary_time", "tick_count"))
    assert sorted(counts) == [
        (parse_utc("10:05"), 2),
        (parse_utc("10:10"), 2),
        (parse_utc("10:15"), 3),
    ]
    assert summary.report() == {"ahead": 1, "late": 1}


def test_settling_forecast_preserves_id_and_load_time(spark, tmp_path):
    def make_batch(*scores: tuple) -> DataFrame:
        rows = [
            (run_id, label, "m", parse_utc(time), close, 0.0, prediction, probabilities)
            for run_id, label, time, close, prediction, probabilities in scores
        ]
        return create_local_dataframe(
            spark, rows, schemas.INPUT_TABLES["classifier_scores"]
        )

    direction_label = "next_24h_direction"
    previous_day = "2026-01-14 10:00"
    source = FileStreamSource(make_batch(), tmp_path / "inbox")
    ledger = forecast_ledger(source.stream, str(tmp_path / "ledger"))
    run_with_crash_recovery(
        source,
        [make_batch((1, direction_label, previous_day, 5.0, 1.0, [0.4, 0.6]))],
        ledger.job,
    )
    [initial_forecast] = to_records(ledger.read())
    assert (
        initial_forecast["forecast_time"],
        initial_forecast["actual_price_at_forecast"],
    ) == (parse_utc("10:00"), None)

    closes = [
        (1, "10:00", 7.0),
        (1, "10:00", 6.0),
        (2, "10:00", 9.0),
        (1, "11:00", 8.0),
    ]
    price_rows = [
        (run_id, "another label", time, close) for run_id, time, close in closes
    ]
    higher_confidence_df = make_batch(
        (1, direction_label, previous_day, 5.0, 0.0, [0.7, 0.3]),
        (1, direction_label, previous_day, 5.0, 1.0, None),
    )
    run_with_crash_recovery(
        source,
        [higher_confidence_df, make_batch(*((*row, 1.0, None) for row in price_rows))],
        ledger.job,
    )
    expected_updates = {
        "is_up_predicted": False,
        "confidence_score": 0.7,
        "actual_price_at_forecast": 7.0,
    }
    assert to_records(ledger.read()) == [initial_forecast | expected_updates]


def test_chain_alerts_handle_out_of_order_transactions(spark, awkward_data, tmp_path):
    transactions_df = read_table(spark, awkward_data, "chain_transactions")
    source = FileStreamSource(transactions_df, tmp_path / "inbox")

    def make_table() -> ChainAlerts:
        return ChainAlerts(source.stream, str(tmp_path / "table"))

    run_with_crash_recovery(
        source, split_out_of_order(transactions_df), lambda: make_table().job()
    )
    assert_same_rows(
        make_table().alerts(), run_sql(awkward_data, streams_sql.CHAIN_ANOMALIES)
    )


def test_late_rows_for_earlier_day_retract_alert(spark, tmp_path):
    baseline_rows = [make_transaction(f"2026-01-10 {hour:02}:00") for hour in range(10)]
    initial_df = create_local_dataframe(
        spark, baseline_rows + [make_transaction("12:00")] * 9, schemas.TRANSACTIONS
    )
    source = FileStreamSource(initial_df, tmp_path / "inbox")
    table = ChainAlerts(source.stream, str(tmp_path / "table"))
    source.deliver(initial_df)
    table.job().drain()
    assert to_sorted_tuples(table.alerts().select("hour_bucket")) == [
        (parse_utc("12:00"),)
    ]
    source.deliver(
        create_local_dataframe(spark, baseline_rows[::2] * 8, schemas.TRANSACTIONS)
    )
    table.job().drain()
    assert table.alerts().collect() == []


def test_chain_bar_join_is_independent_of_stream_arrival_order(
    spark, awkward_data, tmp_path
):
    transactions_df = read_default_chain_transactions(spark, awkward_data)
    bars_df = read_table(spark, awkward_data, "hourly_bars")
    chain_source = FileStreamSource(transactions_df, tmp_path / "chain")
    bar_source = FileStreamSource(bars_df, tmp_path / "bars")
    table = chain_bar_table(
        chain_source.stream, bar_source.stream, str(tmp_path / "table")
    )
    early_bars_df, late_bars_df = split_out_of_order(bars_df, 2)
    run_with_crash_recovery(bar_source, [early_bars_df], table.job)
    assert table.read().collect() == []
    run_with_crash_recovery(
        chain_source, split_out_of_order(transactions_df, 2), table.job
    )
    run_with_crash_recovery(bar_source, [late_bars_df], table.job)
    assert_same_rows(table.read(), run_sql(awkward_data, streams_sql.CHAIN_BAR_JOIN))


def test_partition_merge_handles_repeated_overlapping_and_out_of_order_ranges(
    spark, awkward_data, tmp_path
):
    recent_range = DayRange.between(date(2026, 1, 5), date.max)
    older_range = DayRange.between(date.min, date(2026, 1, 9))
    for date_range in (recent_range, older_range, older_range):
        table = DailySummaryTable(spark, str(tmp_path))
        table.merge_folders(
            read_default_chain_transactions(spark, awkward_data).filter(
                date_range.holds(col("s3_date"))
            )
        )
    assert_same_rows(table.read(), run_sql(awkward_data, chain_sql.LATE_FOLDER_REFRESH))


def test_partition_merge_updates_only_affected_dates(spark, tmp_path):
    table = DailySummaryTable(spark, str(tmp_path))
    initial_rows = [
        make_transaction("2026-01-01 10:00"),
        make_transaction("2026-01-02 10:00"),
    ]
    table.merge_folders(
        create_local_dataframe(spark, initial_rows, schemas.TRANSACTIONS)
    )
    late_rows = [
        make_transaction("2026-01-01 11:00", fee=3.0, folder="2026-01-03 00:00")
    ]
    assert table.merge_folders(
        create_local_dataframe(spark, late_rows, schemas.TRANSACTIONS)
    ) == [date(2026, 1, 1)]
    summary_df = table.read().select(F.day("date"), "tx_count", "late_rows", "avg_fee")
    assert to_sorted_tuples(summary_df) == [(1, 2, 1, 2.0), (2, 1, 0, 1.0)]


def test_refresh_query_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    on_time_rows = [make_transaction(f"2026-01-0{day} 10:00") for day in (1, 2, 3)]
    late_row = make_transaction("2026-01-02 11:00", folder="2026-01-14 00:00")
    write_table(str(tmp_path), "chain_transactions", [*on_time_rows, late_row])
    files = sorted(chain.late_folder_refresh(spark, str(tmp_path)).inputFiles())
    day1_write_id, day2_write_id, day3_write_id = (
        file.rpartition("part-")[2].partition("-")[2] for file in files
    )
    assert day1_write_id == day3_write_id != day2_write_id


FEEDS = {
    "quotes": ("quote_messages", "message_id", feeds_sql.QUOTE_TOPIC_INGEST),
    "mini-tickers": ("socket_frames", "frame_id", feeds_sql.MINI_TICKER_INGEST),
    "trades": ("socket_frames", "frame_id", feeds_sql.TRADE_FEED_INGEST),
}


def test_as_received_summaries_are_written_once_when_topic_resumes_after_close(
    spark, awkward_data, tmp_path
):
    messages_df = read_table(spark, awkward_data, "quote_messages")
    source = FileStreamSource(messages_df, tmp_path / "inbox")
    summary = AsReceivedSummary(spark, str(tmp_path))
    batches = split_in_order(messages_df, "message_id", 5)
    for batch_group in (batches[:3], batches[3:]):
        run_with_crash_recovery(source, batch_group, lambda: summary.job(source.stream))
        summary.close()
    assert_same_rows(
        summary.read(), run_sql(awkward_data, feeds_sql.SUMMARY_AS_RECEIVED)
    )


def test_deduplicator_keeps_first_message_evicts_expired_keys_and_counts_late_messages(
    spark, tmp_path
):
    def make_batch(*rows: tuple) -> DataFrame:
        return create_local_dataframe(spark, rows, schemas.QUOTE_MESSAGES)

    source = FileStreamSource(make_batch(), tmp_path / "inbox")
    deduplicator = QuoteDeduplicator(spark, str(tmp_path), timedelta(minutes=30))
    first_batch_df = make_batch(
        make_quote(2, "10:00", "A", 2, "10:00"), make_quote(1, "10:00", "A", 1, "10:00")
    )
    second_batch_df = make_batch(
        make_quote(3, "10:01", "A", 3, "10:00"), make_quote(4, "12:00", "B", 4, "12:00")
    )
    run_with_crash_recovery(
        source,
        [first_batch_df, second_batch_df],
        lambda: deduplicator.job(source.stream),
    )

    source.deliver(
        make_batch(
            *(make_quote(n, "12:01", "A", n, "10:00") for n in (5, 6)),
            make_quote(7, "12:01", "C", 7, "11:30:01"),
        )
    )
    deduplicator.job(source.stream).drain()
    assert to_sorted_tuples(
        deduplicator.read().select("symbol", "message_id", "avg_price")
    ) == [("A", 1, 1), ("B", 4, 4), ("C", 7, 7)]

    source.deliver(make_batch(make_quote(8, "15:00", "D", 8, "15:00")))
    deduplicator.job(source.stream).drain()
    assert to_sorted_tuples(deduplicator.remembered_keys().select("symbol")) == [("D",)]
    assert QuoteDeduplicator(spark, str(tmp_path)).report() == 2


def test_deduplicator_emits_all_on_time_keys_regardless_of_batch_size(
    spark, small_data
):
    reference_quotes = run_sql(small_data, feeds_sql.DEDUPLICATED_QUOTES)
    emitted_rows = to_sorted_tuples(feeds.stream_quote_dedupe(spark, small_data))
    assert emitted_rows == to_sorted_tuples(
        feeds.stream_quote_dedupe(spark, small_data, batch_rows=500)
    )
    assert len(emitted_rows) == len(set(emitted_rows))
    assert (
        {row[:-1] for row in to_sorted_tuples(reference_quotes) if not row[-1]}
        <= set(emitted_rows)
        <= {row[:-1] for row in to_sorted_tuples(reference_quotes)}
    )


def collect_replay_batches(
    spark, folder, batch_rows: int
) -> tuple[list[list], set[str]]:
    """Replay the log under `folder` and return the positions in each batch and the set of source file paths."""
    batches, files = [], set()

    def record_batch(batch_df: DataFrame, batch_id: int) -> None:
        rows = batch_df.orderBy("position").collect()
        batches.append([row.position for row in rows])
        files.update(row.file_path for row in rows)

    source = ReplaySource(
        f"{folder}/log",
        "position bigint, note string",
        lambda df: df.filter("note = 'used'").drop("note"),
    )
    streams = (
        stream.select("*", "_metadata.file_path")
        for stream in replay(spark, [source], "position", batch_rows)
    )
    drain_streams(
        streams, lambda stream: StreamJob(stream, record_batch, f"{folder}/progress")
    )
    return batches, files


def test_replay_of_overlapping_files_stages_only_selected_data_and_emits_in_order(
    spark, tmp_path
):
    positions = [None, *range(30), *range(2**62, 2**62 + 10)]
    rows = [(position, note) for position in positions for note in ("used", "other")]
    create_local_dataframe(spark, rows, "position bigint, note string").repartition(
        3
    ).write.parquet(f"{tmp_path}/log")
    batches, files = collect_replay_batches(spark, tmp_path, batch_rows=11)
    assert (
        len(batches) == 4
        and [position for batch in batches for position in batch] == positions
    )
    staged_df = spark.read.parquet(*files)
    assert staged_df.columns == ["position"] and staged_df.count() == len(positions)


def test_replay_reads_non_overlapping_files_in_place(spark, tmp_path):
    for start in (20, 0, 30, 10):
        df = (
            spark.range(start, start + 10, numPartitions=1)
            .toDF("position")
            .withColumn("note", lit("used"))
        )
        df.write.mode("append").parquet(f"{tmp_path}/log")
    batches, files = collect_replay_batches(spark, tmp_path, batch_rows=25)
    assert batches == [list(range(20)), list(range(20, 40))]
    assert all(f"{tmp_path}/log/" in file for file in files)

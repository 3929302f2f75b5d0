"""Tests for the live service: data visible to each refresh and failure recovery. All messages are synthetic."""

from __future__ import annotations

import signal
import threading
import time

import pytest

from tests.compare import to_sorted_tuples
from tests.rows import parse_utc, make_quote
from tickweave import cli, schemas
from tickweave.sources.files import table_path
from tickweave.sources.serving import US_SECTOR_SUMMARY, US_STOCK_SUMMARY, FolderStore

MESSAGES_SCHEMA = f"feed string, {schemas.QUOTE_MESSAGES}"


class FlakyStore(FolderStore):
    """A store whose next `failures` appends to the sector summary table raise OSError."""

    failures = 0

    def _append(self, table, df):
        if table == US_SECTOR_SUMMARY and self.failures:
            self.failures -= 1
            raise OSError("the store is down")
        super()._append(table, df)


def make_stock_quote(
    sequence_number: int, received_at: str, price: float, event_time: str
) -> tuple:
    return "quote", *make_quote(
        sequence_number, received_at, "A", price, event_time, kind="us_stock"
    )


def read_mean_prices(store) -> dict:
    avg_prices_df = store.read_summary(US_STOCK_SUMMARY).filter(
        "metric_type = 'avg_price'"
    )
    return dict(to_sorted_tuples(avg_prices_df.select("summary_time", "metric_value")))


def test_cli_service_runs_until_sigterm(spark, tiny_data, tmp_path):
    store = FolderStore(spark, f"{tmp_path}/serving")

    def send_sigterm_after_refresh() -> None:
        deadline = time.monotonic() + 120
        while (
            not any(tmp_path.glob(f"serving/{US_SECTOR_SUMMARY.name}/period_*"))
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
        signal.pthread_kill(threading.main_thread().ident, signal.SIGTERM)

    tables_by_option = {
        "--quotes": "quote_messages",
        "--frames": "socket_frames",
        "--assets": "asset_meta",
    }
    input_args = [
        f"{option}={table_path(tiny_data, name)}"
        for option, name in tables_by_option.items()
    ]
    settings = [
        f"--set=serving.folder={tmp_path}/serving",
        f"--set=ticks.folder={tmp_path}/ticks",
    ]
    previous_handler = signal.signal(signal.SIGTERM, lambda *_: None)
    watcher = threading.Thread(target=send_sigterm_after_refresh)
    watcher.start()
    try:
        assert (
            cli.main(
                ["service", *input_args, f"--output={tmp_path}/service", *settings]
            )
            == 0
        )
    finally:
        watcher.join()
        signal.signal(signal.SIGTERM, previous_handler)
    assert read_mean_prices(store) and spark.streams.active == []

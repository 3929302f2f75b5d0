"""Test half-up rounding, ties and null handling in each query family against hand-computed results."""

from __future__ import annotations

import math
from datetime import date

import pytest

from tests.awkward import write_empty_tables, write_table
from tests.compare import to_sorted_tuples
from tests.rows import parse_utc, make_quote, make_transaction
from tickweave.operators.correlations import correlate_features_with_returns
from tickweave.queries import bars, chain, feeds, scores, streams
from tickweave.sources.files import create_local_dataframe


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a query on the given tables (all others empty) and returns the selected columns."""

    def run_query(query, columns: str, **tables) -> list[tuple]:
        write_empty_tables(str(tmp_path))
        for name, rows in tables.items():
            write_table(str(tmp_path), name, rows)
        return to_sorted_tuples(query(spark, str(tmp_path)).select(*columns.split()))

    return run_query


def make_tick(
    symbol: str | None, price: float | None, event_time: str, kind: str = "crypto"
) -> tuple:
    return symbol, kind, price, parse_utc(event_time), None


def test_daily_means_round_half_away_from_zero_and_skip_nulls(run):
    rows = [make_transaction("2026-01-01 10:00", fee) for fee in (2.0, 3.0, None)] + [
        make_transaction("2026-01-02 10:00", None)
    ]
    actual = run(
        chain.daily_summary_by_date,
        "date tx_count avg_fee max_fee",
        chain_transactions=rows,
    )
    assert actual == [
        (date(2026, 1, 1), 3, 3.0, 3.0),
        (date(2026, 1, 2), 1, None, None),
    ]


def test_rolling_features_handle_very_large_values(run):
    rows = [
        make_transaction(f"2026-01-0{day} 10:00", fee)
        for day, fee in ((1, 4e17), (2, 2e18), (3, 6e17))
    ]
    actual = run(
        chain.daily_fee_value_features,
        "date total_fee_3d_avg total_fee_7d_zscore",
        chain_transactions=rows,
    )
    assert [row[1:] for row in actual] == [(4e17, None), (1.2e18, 0.71), (1e18, -0.46)]


def test_daily_kline_deduplication_keeps_first_row_even_with_invalid_close(run):
    def make_kline(row_id: int, day: int, close: str) -> tuple:
        open_time = str(int(parse_utc(f"2026-01-0{day} 00:00").timestamp()) * 1000)
        return (
            row_id,
            "A",
            "1d",
            "2026-01",
            open_time,
            "1",
            "1",
            "1",
            close,
            *[None] * 7,
        )

    rows = [
        make_kline(1, 1, "4"),
        make_kline(2, 2, "5"),
        make_kline(3, 3, "n/a"),
        make_kline(4, 3, "6"),
        make_kline(5, 4, "7"),
    ]
    actual = run(
        bars.daily_close_returns,
        "date close daily_return next_daily_return",
        kline_rows=rows,
    )
    assert [row[1:] for row in actual] == [
        (4, None, 0.25),
        (5, 0.25, None),
        (None, None, None),
        (7, None, None),
    ]


def test_auc_gives_half_credit_to_tied_probabilities(run):
    cases = [(1.0, 0.9), (1.0, 0.5), (0.0, 0.5), (0.0, 0.1), (None, 0.7)]
    rows = [
        (
            1,
            "direction",
            "m",
            parse_utc("10:00"),
            1.0,
            label,
            float(prob_up > 0.5),
            [1 - prob_up, prob_up],
        )
        for label, prob_up in cases
    ]
    assert run(scores.classifier_ranking, "auc accuracy", classifier_scores=rows) == [
        (0.875, 0.75)
    ]


def test_json_decoder_rejects_closing_bracket_injection(run):
    # The first frame and the first two quotes are malformed on purpose.
    trade = '[{"T":"t","S":"a","p":1}]'
    frames = [
        (1, "trade", parse_utc("10:00"), f"{trade},null]"),
        (2, "trade", parse_utc("10:01"), trade),
    ]
    assert run(feeds.trade_feed_ingest, "window_start", socket_frames=frames) == [
        (parse_utc("10:01"),)
    ]
    quotes = [make_quote(i, "10:00", "A", i, "10:00") for i in (1, 2, 3, 4)]
    suffixes = (",null] junk", ",{}]", " ", "")
    messages = [
        (*quote[:2], quote[2] + suffix)
        for quote, suffix in zip(quotes, suffixes, strict=True)
    ]
    assert run(feeds.quote_topic_ingest, "avg_price", quote_messages=messages) == [
        (3.0,)
    ]


def test_tick_on_five_minute_boundary_opens_next_bar(run):
    rows = [
        make_tick("A", 2.0, "10:00"),
        make_tick("A", 0.0, "10:04:59"),
        make_tick("A", None, "10:03"),
        make_tick("A", 7.0, "10:05"),
    ]
    actual = run(
        streams.stream_five_minute_bars,
        "bar_start open low close tick_count",
        price_ticks=rows,
    )
    assert actual == [
        (parse_utc("10:00"), 2, 0, 0, 2),
        (parse_utc("10:05"), 7, 7, 7, 1),
    ]


def test_correlations_require_two_finite_observations_and_nonzero_variance(spark):
    days = [date(2026, 1, day) for day in (1, 2, 3)]
    features_df = create_local_dataframe(
        spark, zip(days, [1, 2, 3], [0.1] * 3), "date date, rising bigint, flat double"
    )
    returns = zip(["A"] * 3, days, [1.0, 3.0, 2.0], [5.0, math.inf, None])
    schema = "symbol string, date date, daily_return double, next_daily_return double"
    actual = to_sorted_tuples(
        correlate_features_with_returns(
            features_df, create_local_dataframe(spark, returns, schema)
        )
    )
    assert actual == [
        ("A", "flat", 3, None, 1, None),
        ("A", "rising", 3, pytest.approx(0.5), 1, None),
    ]

"""Small input tables covering the edge cases that their data contracts allow.

All data is synthetic, including the deliberately corrupted messages and CSV fields.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tickweave.schemas import BLOCK_FIELDS, INPUT_TABLES, KLINE_FIELDS
from tickweave.sources.files import as_struct, table_path

# Force large-table code paths on small tables: split series, disable partition coalescing and automatic broadcast joins.
LARGE_DATA_CONF = {
    "spark.tickweave.series.maxRows": "150",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

END_TIME = datetime(2026, 1, 15, 20, tzinfo=UTC)
CRYPTO_SYMBOLS = [
    "BTCUSDT",
    "btcusdt",
    "BTCUSDT ",
    "USDT",
    "ÄÖETH",
    "雲BTC",
    "",
    'a,"b"',
    "x/y=z",
    "L" * 300,
]
STOCK_SYMBOLS = ["AAA", "BBB", "BTCUSDT", *(f"FLAT{i}" for i in range(11))]
MALFORMED_FIELDS = [
    None,
    "",
    " ",
    "-",
    "n/a",
    "1,204",
    "12x4",
    '"7"',
    "1.5d",
    "NaN",
    "1e999",
    "7\n",
    "\t7",
    "٣",
    "9" * 25,
]


def write_table(folder: str, name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to Parquet using the schema of the named input table."""
    schema = to_arrow_schema(as_struct(INPUT_TABLES[name]))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, table_path(folder, name))


def write_empty_tables(folder: str) -> None:
    """Write an empty version of every input table."""
    for name in INPUT_TABLES:
        write_table(folder, name, [])


def write_edge_case_tables(folder: str, seed: int = 7) -> None:
    """Generate edge-case rows for every input table and write them in random order."""
    generators = {
        "price_ticks": _ticks,
        "tick_arrivals": _generate_tick_arrivals,
        "quote_messages": _generate_quotes,
        "socket_frames": _generate_socket_frames,
        "stock_history": _generate_stock_history,
        "asset_meta": _assets,
        "metric_history": _generate_metrics,
        "chain_transactions": _generate_transactions,
        "block_rows": _generate_blocks,
        "kline_rows": _generate_archive_lines,
        "hourly_bars": _generate_bars,
        "classifier_scores": _generate_classifier_scores,
        "regressor_scores": _generate_regressor_scores,
    }
    for name, generate_rows in generators.items():
        rng = random.Random(f"{name}-{seed}")
        rows = list(generate_rows(rng))
        rng.shuffle(rows)
        write_table(folder, name, rows)


def _maybe_replace(
    rng: random.Random,
    value: object,
    replacements: Sequence = (None,),
    share: float = 0.93,
) -> object:
    return value if rng.random() < share else rng.choice(replacements)


def _random_minute(rng: random.Random, lookback_minutes: int = 180) -> datetime:
    return END_TIME - timedelta(minutes=rng.randrange(lookback_minutes))


def _assets(rng: random.Random) -> Iterator[tuple]:
    yield "BTCUSDT", "crypto", "BTC", "USDT", "major", None, True
    yield "雲BTC", "crypto", None, None, "cloud", None, True
    yield "ÄÖETH", "crypto", "Ä", "ZED", None, None, False
    yield "AAA", "us_stock", None, None, None, "farming", True
    yield "BBB", "us_stock", None, None, "not a sector", None, True
    yield "^IDX", "index", None, None, None, None, True
    yield "IDLE", "hk_stock", None, None, None, None, False


def _ticks(rng: random.Random) -> Iterator[tuple]:
    series_keys = [(symbol, "crypto") for symbol in [*CRYPTO_SYMBOLS, None]] + [
        (symbol, "us_stock") for symbol in STOCK_SYMBOLS
    ]
    series_keys += [
        ("^IDX", "hk_stock"),
        ("HK1", "index"),
        ("HK1", "hk_stock"),
        ("BTCUSDT", "Crypto"),
        ("AAA", "crypto "),
    ]
    prices = {}
    for _ in range(2400):
        symbol, asset_type = _maybe_replace(
            rng, ("BTCUSDT", "crypto"), series_keys, share=0.35
        )
        offset = timedelta(
            microseconds=rng.choice([0, 0, 1, -1, 30_000_500, 90_000_000])
        )
        event_time = (
            _random_minute(rng)
            + offset
            - timedelta(days=rng.choice([0, rng.randrange(40)]))
        )
        price = (
            10.005
            if (symbol or "").startswith("FLAT")
            else round(rng.uniform(10, 10.2), 3)
        )
        prices[symbol, asset_type, event_time] = _maybe_replace(
            rng, price, [None, 0.0, -3.5, 0.0000000012, 12345678.905, 2.0005], 0.96
        )
    for (symbol, asset_type, event_time), price in prices.items():
        yield symbol, asset_type, price, event_time, _maybe_replace(
            rng, None, [event_time + timedelta(minutes=5)]
        )


def _generate_tick_arrivals(rng: random.Random) -> Iterator[tuple]:
    for i, tick in enumerate(_ticks(rng)):
        lag_seconds = _maybe_replace(
            rng, 1, [600, 601, 7200, -60, -61, -365 * 86_400], 0.8
        )
        yield i, tick[3].replace(microsecond=0) + timedelta(seconds=lag_seconds), *tick


def _generate_quotes(rng: random.Random) -> Iterator[tuple]:
    invalid_timestamps = [
        None,
        "",
        "2026-02-30 10:00:00",
        "2026-01-15T19:00:00",
        "2026-01-15 24:00:00",
        "2026-1-15 19:00:00",
        5,
    ]
    for i in range(600):
        received_at = END_TIME - timedelta(seconds=20 * (600 - i))
        delay = timedelta(minutes=rng.choice([0, 0, 1, 55, 60, 61, 130]))
        event_time = _maybe_replace(
            rng, received_at.replace(second=0) - delay, [END_TIME]
        )
        edge_case_prices = [None, 0, "0.0", "7.25", "1e2", -4, "n/a", "NaN", True]
        message = {
            "symbol": _maybe_replace(
                rng,
                rng.choice(["HK1", "^IDX", "hk1", "HK1 ", "港"]),
                [None, "", 700, ["HK1"]],
            ),
            "price": _maybe_replace(
                rng, round(rng.uniform(5, 6), 2), edge_case_prices, 0.8
            ),
            "timestamp": _maybe_replace(
                rng, f"{event_time:%Y-%m-%d %H:%M:%S}", invalid_timestamps
            ),
            "type": _maybe_replace(rng, "hk_stock", [None, "", "index", "crypto", 1]),
            "Symbol": "ignored",
        }
        payload = json.dumps(message)
        malformed_payloads = [
            None,
            "",
            "null",
            "{}",
            payload[:-1],
            f"[{payload}]",
            f"{payload} junk",
            payload + payload,
            payload.replace('"', "'"),
        ]
        malformed_payloads += [f"{payload},null] junk", f"{payload},{{}}]"]
        yield 5_000_000_000 + 3 * i, received_at, _maybe_replace(
            rng, payload, malformed_payloads, 0.88
        )


def _generate_socket_frames(rng: random.Random) -> Iterator[tuple]:
    edge_case_prices = [None, "", "n/a", 0, "0", -1.5, "1e999", [1]]
    for i in range(240):
        received_at = _random_minute(rng, 70)
        feed = rng.choice(["mini_ticker", "trade", "Trade"])
        events = []
        for _ in range(rng.randrange(7)):
            epoch_millis = int(_random_minute(rng, 70).timestamp()) * 1000 + rng.choice(
                [0, 0, 7]
            )
            price = _maybe_replace(
                rng,
                rng.choice([str, float])(round(rng.uniform(9, 11), 2)),
                edge_case_prices,
                0.8,
            )
            if feed == "mini_ticker":
                event_time = _maybe_replace(
                    rng,
                    epoch_millis,
                    [None, -1, 253_402_300_800_000, 1.5, "soon"],
                    0.85,
                )
                events.append(
                    {
                        "e": "mini",
                        "E": event_time,
                        "s": _maybe_replace(rng, rng.choice(CRYPTO_SYMBOLS[:6])),
                        "c": price,
                    }
                )
            else:
                symbol = _maybe_replace(
                    rng, rng.choice(STOCK_SYMBOLS[:3]), [None, "", 12], 0.85
                )
                events.append(
                    {
                        "T": _maybe_replace(rng, "t", ["T", "q", None], 0.8),
                        "S": symbol,
                        "s": 5,
                        "p": price,
                        "t": 1,
                    }
                )
        payload = json.dumps(events)
        malformed_payloads = [
            None,
            "ping",
            payload[:-1],
            f"{payload}]",
            json.dumps([*events, 1]),
            json.dumps([None, *events]),
            payload[1:-1],
        ]
        malformed_payloads += [f"{payload},null]", f"{payload},[{{}}]]"]
        yield i, feed, received_at, _maybe_replace(
            rng, payload, malformed_payloads, 0.85
        )


def _generate_stock_history(rng: random.Random) -> Iterator[tuple]:
    utc_offsets = {"": 0, "+00:00": 0, "-05:00": -300, "+05:45": 345}
    for i in range(300):
        suffix, offset_minutes = rng.choice(list(utc_offsets.items()))
        local_time = f"{_random_minute(rng, 60) + timedelta(minutes=offset_minutes):%Y-%m-%d %H:%M:%S}"
        invalid_timestamps = [
            None,
            "",
            "no data",
            f"{local_time}Z",
            f"{local_time}-0500",
            f" {local_time}",
            "2025-13-01 09:30:00-05:00",
        ]
        close = _maybe_replace(
            rng, round(rng.uniform(1, 2), 2), [None, float("nan"), 0.0], 0.85
        )
        yield i, rng.choice(STOCK_SYMBOLS[:2]), _maybe_replace(
            rng, local_time + suffix, invalid_timestamps, 0.85
        ), close


def _generate_metrics(rng: random.Random) -> Iterator[tuple]:
    for _ in range(300):
        timestamp = _maybe_replace(rng, END_TIME - timedelta(hours=rng.randrange(600)))
        metric = rng.choice(
            ["avg_price", "avg_price", "min_price", "momentum", "AVG_PRICE", None]
        )
        yield timestamp, _maybe_replace(
            rng, rng.choice(CRYPTO_SYMBOLS[:2])
        ), metric, _maybe_replace(rng, round(rng.uniform(-5, 50), 2)), timestamp


def _generate_transactions(rng: random.Random) -> Iterator[tuple]:
    for i in range(3000):
        hours_ago = rng.choice(
            [
                hour
                for hour in (rng.randrange(900), rng.randrange(300), 30)
                if not 400 < hour < 460
            ]
        )
        timestamp = END_TIME - timedelta(hours=hours_ago, minutes=rng.choice([0, 10]))
        partition_date = timestamp.date() + timedelta(
            days=_maybe_replace(rng, 0, [1, 6])
        )
        fee = _maybe_replace(rng, round(rng.paretovariate(2), 2), [None, 0.0])
        amounts = (
            _maybe_replace(rng, round(rng.uniform(1, 9000), 2)) for _ in range(2)
        )
        chain = _maybe_replace(rng, "btc", ["eth", "BTC"], 0.85)
        day, block_time, size = (
            _maybe_replace(rng, value) for value in (timestamp.date(), timestamp, i)
        )
        row = (i, chain, partition_date, day, block_time, size, fee, *amounts)
        yield from [row] * _maybe_replace(rng, 1, [2])
    yield from [
        (1, "btc", END_TIME.date(), END_TIME.date(), END_TIME, 200, 0.1, 3.3, 3.2)
    ] * 1500
    pre_epoch_time = datetime(1969, 12, 31, 23, 59, 59, 5, UTC)
    yield 2, "btc", date(
        2023, 4, 19
    ), pre_epoch_time.date(), pre_epoch_time, 1, 2.5, None, None


def _generate_blocks(rng: random.Random) -> Iterator[tuple]:
    yield from [
        BLOCK_FIELDS,
        BLOCK_FIELDS,
        (None,) * 5,
        ("",) * 5,
        ("#1", "a\r\nb", "\\", '"', "\0"),
    ]
    for height in range(200):
        day = f"2026-01-{rng.randint(1, 6):02}"
        numeric_fields = (
            _maybe_replace(rng, str(value), [*MALFORMED_FIELDS, " +12 ", "-3"], 0.75)
            for value in (height, 2 * height, 999)
        )
        yield f"{day} 10:00:00", _maybe_replace(
            rng, day, [f" {day} ", "2026-02-30", "2026-1-1", None], 0.8
        ), *numeric_fields


def _generate_archive_lines(rng: random.Random) -> Iterator[tuple]:
    yield 0, "BTCUSDT", "1h", "2026-01", *KLINE_FIELDS
    yield 1, "NOTHING", "1h", "2026-01", *(None,) * 12
    for line_number in range(2, 1500):
        interval = _maybe_replace(rng, "1h", ["1d"], 0.8)
        open_seconds = int(END_TIME.timestamp()) - 3600 * rng.randrange(400)
        units_per_second = rng.choice([1000, 1_000_000])
        fields = [
            open_seconds * units_per_second + rng.choice([0, 999]),
            *(round(rng.uniform(90, 110), 2) for _ in range(5)),
        ]
        fields += [
            (open_seconds + 3600) * units_per_second - 1,
            "1.5e3",
            rng.randrange(1, 900),
            ".5",
            "5.",
            0,
        ]
        csv_fields = [
            _maybe_replace(
                rng, f"{field}", [*MALFORMED_FIELDS, f" {field} ", "0"], 0.985
            )
            for field in fields
        ]
        yield line_number, _maybe_replace(
            rng, "BTCUSDT", CRYPTO_SYMBOLS, 0.7
        ), interval, rng.choice(["2025-12", "2026-01"]), *csv_fields


def _generate_bars(rng: random.Random) -> Iterator[tuple]:
    bar_counts = {
        "BTCUSDT": 800,
        "雲BTC": 330,
        "btcusdt": 130,
        "FLAT": 90,
        "FEW": 56,
        "TWO": 26,
        "": 25,
        "ONE": 1,
    }
    for symbol, bar_count in bar_counts.items():
        price = 100.0
        yield symbol, *(None,) * 11
        for hours_ago in sorted(
            rng.sample(range(bar_count + 20), bar_count), reverse=True
        ):
            is_volatile = hours_ago // 60 % 3 == 0
            price *= (
                1
                if symbol == "FLAT"
                else rng.lognormvariate(0, 0.03 if is_volatile else 0.005)
            )
            open_time = END_TIME - timedelta(hours=hours_ago)
            close = _maybe_replace(rng, round(price, 2), [None, 0.0], 0.997)
            volume = _maybe_replace(
                rng, rng.uniform(1, 9) * (1 + is_volatile), share=0.98
            )
            trades = _maybe_replace(rng, 50, share=0.98)
            yield symbol, open_time, open_time + timedelta(seconds=3599), *(
                close,
            ) * 4, volume, 7.0, trades, 1.0, None


def _generate_classifier_scores(rng: random.Random) -> Iterator[tuple]:
    for _ in range(1200):
        model = _maybe_replace(
            rng, "boosted_trees", ["random_forest", "Zeta", "älpha", "one_class"], 0.4
        )
        label = (
            1.0
            if model == "one_class"
            else _maybe_replace(rng, float(rng.random() < 0.3), [None, 2.0])
        )
        score = 0.5 if model in ("Zeta", "älpha") else round(rng.random(), 2)
        probability = _maybe_replace(
            rng, [1 - score, score], [None, [], [1.0], [0.2, None]]
        )
        target = _maybe_replace(
            rng, "next_24h_volatility_spike", ["next_24h_direction"], 0.8
        )
        hour = _maybe_replace(rng, END_TIME - timedelta(hours=rng.randrange(50)))
        close = _maybe_replace(rng, 100.0)
        yield _maybe_replace(
            rng, 1, [2]
        ), target, model, hour, close, label, _maybe_replace(
            rng, float(score > 0.5)
        ), probability


def _generate_regressor_scores(rng: random.Random) -> Iterator[tuple]:
    for _ in range(400):
        run_id = rng.randrange(3)
        target = rng.choice(["next_24h_realized_volatility", "daily_price"])
        values = [
            _maybe_replace(rng, round(rng.uniform(0, 3), 1), [None, 0.0])
            for _ in range(4)
        ]
        values[1] = 0.1 if run_id == 0 else values[1]
        hour = _maybe_replace(rng, END_TIME - timedelta(hours=rng.randrange(9)))
        yield run_id, target, rng.choice(
            ["boosted_trees", "random_forest"]
        ), hour, *values

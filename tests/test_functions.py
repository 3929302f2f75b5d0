"""Test column expressions on hand-picked values and against Python arithmetic."""

from __future__ import annotations

import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import to_records, to_sorted_tuples
from tests.rows import parse_utc
from tickweave.functions import clock, exact, fields, numbers
from tickweave.functions.messages import decode_json, extract_json_string
from tickweave.sources.files import create_local_dataframe


def apply(spark, column_fn, values, data_type="string"):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [
        row["result"]
        for row in to_records(df.select(column_fn(col("value")).alias("result")))
    ]


FIELD_CASES = {
    fields.whole_number: {
        "+7": 7,
        "-007": -7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "7.0": None,
        "7\n": None,
    },
    fields.finite_number: {
        "1.": 1.0,
        "-.5e1": -5.0,
        "1e999": None,
        "NaN": None,
        "1.5d": None,
        "0x1p3": None,
        "": None,
    },
    fields.calendar_date: {
        "2024-02-29": date(2024, 2, 29),
        "2026-02-29": None,
        "2026-1-1": None,
        "0000-01-01": None,
    },
    fields.utc_time: {
        "2026-01-15 19:00:01": parse_utc("19:00:01"),
        "2026-01-15 24:00:00": None,
        "2026-01-15 19:00:60": None,
    },
    fields.offset_time: {
        "2026-01-15 14:00:00-05:00": parse_utc("19:00"),
        "2026-01-15 19:00:00": parse_utc("19:00"),
        "2026-01-15 19:00:00Z": None,
        "2026-01-15 19:00:00+05:61": None,
    },
    fields.epoch_milliseconds: {
        "1768503600007": parse_utc("19:00:00.007"),
        "253402300800000": None,
        "-1": None,
    },
    fields.epoch_in_either_unit: {
        "1768503600999": parse_utc("19:00"),
        "1768503600999999": parse_utc("19:00"),
        "10000000000000": parse_utc("2286-11-20 17:46:40"),
        "10000000000001": parse_utc("1970-04-26 17:46:40"),
        "253402300799999999": parse_utc("9999-12-31 23:59:59"),
        "253402300800000000": None,
    },
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("parse", FIELD_CASES, ids=lambda parse: parse.__name__)
def test_field_parsers_return_parsed_value_or_null(spark, configure, parse, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    cases = FIELD_CASES[parse] | {None: None}
    assert apply(spark, parse, cases) == list(cases.values())


def test_time_buckets_use_utc_and_round_down_before_epoch(spark):
    timestamps = [parse_utc("23:59:59.999999"), parse_utc("1969-12-31 23:59:59.5")]
    assert apply(spark, clock.utc_hour, timestamps, "timestamp") == [
        parse_utc("23:00"),
        parse_utc("1969-12-31 23:00"),
    ]
    assert apply(spark, clock.utc_date, timestamps, "timestamp") == [
        date(2026, 1, 15),
        date(1969, 12, 31),
    ]
    assert apply(spark, clock.utc_hour_of_day, timestamps, "timestamp") == [23, 23]
    assert apply(spark, clock.utc_midnight, [date(2026, 1, 15)], "date") == [
        parse_utc("00:00")
    ]


def test_day_range_is_half_open_and_rejects_zero_days(spark):
    day_range = clock.DayRange(date(2026, 1, 15), 2)
    boundaries = [
        parse_utc("2026-01-14 23:59:59.999999"),
        parse_utc("00:00"),
        parse_utc("2026-01-16 23:59:59.999999"),
        parse_utc("2026-01-17 00:00"),
    ]
    assert apply(spark, day_range.covers, boundaries, "timestamp") == [
        False,
        True,
        True,
        False,
    ]
    with pytest.raises(ValueError, match="at least one day"):
        clock.DayRange(date(2026, 1, 15), 0)


@pytest.mark.parametrize("share", ["0.8", "0.75", "0.29", "0.07", "1"])
def test_floor_and_ceil_fraction_are_exact(spark, share):
    counts = [*range(201), 10**12 + 1]
    products = [Fraction(share) * count for count in counts]
    assert apply(
        spark, lambda n: numbers.floor_fraction(n, float(share)), counts, "long"
    ) == list(map(math.floor, products))
    assert apply(
        spark, lambda n: numbers.ceil_fraction(n, float(share)), counts, "long"
    ) == list(map(math.ceil, products))


def test_log_return_requires_two_positive_prices(spark):
    prices = [4.0, 0.0, -1.0, math.nan, None]
    actual = apply(
        spark, lambda price: numbers.log_return(lit(2.0), price), prices, "double"
    )
    assert actual == [pytest.approx(math.log(0.5)), None, None, None, None]


def test_exact_aggregates_match_decimal_arithmetic(spark):
    rng = random.Random(1)
    groups = [
        [
            round(rng.uniform(-1, 3) * 10 ** rng.choice([0, 3, 9]), rng.choice([2, 3]))
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(400)
    ] + [[10.0, 10.01], [-10.0, -10.01], [0.1, 0.2, 1.2e-12]]
    df = create_local_dataframe(
        spark,
        [(n, value) for n, group in enumerate(groups) for value in group],
        "n int, value double",
    )
    aggregated_df = (
        df.repartition(5)
        .groupBy("n")
        .agg(exact.exact_sum(col("value")), exact.rounded_mean(col("value"), 2))
    )
    for group_id, total, mean in to_sorted_tuples(aggregated_df):
        decimals = [Decimal(repr(value)) for value in groups[group_id]]
        assert total == sum(decimals)
        assert mean == float(
            (sum(decimals) / len(decimals)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


@pytest.mark.parametrize("extreme", [math.inf, math.nan, 1e300])
def test_exact_aggregates_fall_back_to_floating_point(spark, extreme):
    df = create_local_dataframe(spark, [(1.0,), (extreme,), (None,)], "value double")
    total, mean = df.agg(
        exact.exact_total(col("value")), exact.rounded_mean(col("value"), 2)
    ).first()
    assert [total, mean] == pytest.approx([extreme, extreme / 2], nan_ok=True)


def test_decode_json_requires_single_value_matching_schema(spark):
    # Synthetic payloads, including deliberately malformed ones.
    payloads = {
        ' {"s": "A", "S": 1} ': "A",
        '{"s": "\\u6e2f"}': "港",
        '{"s": 700}': None,
        '{"s": ""}': None,
        '{"s": "A"} junk': None,
        '{"s": "A"}, {"s": "B"}': None,
        '[{"s": "A"}]': None,
        "{'s': 'A'}": None,
        '{"s": "A", "cut": ': None,
        '{"s": "A"},null] junk': None,
        '{"s": "A"},{}]': None,
        '{"s": "A"},{"end_of_payload": "forged"}]': None,
    }
    df = create_local_dataframe(
        spark, [(payload,) for payload in payloads], "payload string"
    )
    decoded_df = df.withColumn("body", decode_json("payload", "struct<s: variant>"))
    assert (
        dict(
            to_sorted_tuples(
                decoded_df.select("payload", extract_json_string(col("body.s")))
            )
        )
        == payloads
    )

"""Bounded-state consumers of the unbounded quote topic."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from tickweave.functions.clock import FIVE_MINUTES, HOUR, floor_time, shift_time
from tickweave.functions.numbers import holds
from tickweave.operators.columns import deduplicate_by_key
from tickweave.operators.feeds import filter_valid_quotes, decode_quotes
from tickweave.operators.price_digests import (
    SYMBOL_KEYS,
    compute_digests,
    merge_by_refresh,
    explode_by_refresh,
    with_price_metrics,
)
from tickweave.schemas import TICK_KEY
from tickweave.sources.files import as_struct, create_local_dataframe, write_parquet
from tickweave.streaming.batches import BatchOutput, BatchState
from tickweave.streaming.jobs import StreamJob

log = logging.getLogger(__name__)

DEDUP_STATE_TTL = timedelta(hours=1)

_QUOTE_SCHEMA = "symbol string, type string, window_start timestamp, message_id bigint, avg_price double"
_SUMMARY_SCHEMA = (
    "summary_time timestamp, type string, symbol string, tick_count bigint, avg_price double, max_price double, "
    "min_price double, latest_price double"
)


class QuoteDeduplicator:
    """Emits the first message for each symbol, type and event time, and evicts keys older than ``state_ttl``.

    Tracks the maximum event time seen, capping each quote's event time at its arrival time. A message that is
    ``state_ttl`` or more behind the maximum of the preceding messages is dropped as late. Spark's watermark only
    advances between batches, which would make lateness depend on batch boundaries. State holds one TTL of keys.
    """

    def __init__(
        self, spark: SparkSession, folder: str, state_ttl: timedelta = DEDUP_STATE_TTL
    ) -> None:
        self._output = BatchOutput(spark, f"{folder}/quotes", _QUOTE_SCHEMA)
        self._tallies = BatchOutput(
            spark, f"{folder}/tallies", "clock bigint, late bigint"
        )
        self._keys = BatchState(
            spark,
            f"{folder}/keys",
            "symbol string, type string, window_start timestamp",
        )
        self._folder = folder
        self._delay_micros = state_ttl // timedelta(microseconds=1)

    def job(self, messages: DataFrame) -> StreamJob:
        """Build the job that deduplicates a stream of messages ordered by ``message_id``."""
        capped_event_time = unix_micros(least("window_start", "received_at")).alias(
            "clock"
        )
        quotes = filter_valid_quotes(decode_quotes(messages)).select(
            *TICK_KEY, "message_id", "avg_price", capped_event_time
        )
        return StreamJob(quotes, self._pass_on, f"{self._folder}/progress")

    def read(self) -> DataFrame:
        """Return the deduplicated quotes emitted so far."""
        return self._output.read()

    def remembered_keys(self) -> DataFrame:
        """Return the keys held in state after the latest batch."""
        return self._keys.into(len(self._tallies.batches()))

    def report(self) -> int:
        """Log and return the number of messages dropped as late across all batches and restarts."""
        late_count = self._tallies.read().agg(F.sum("late")).first()[0] or 0
        log.info("%d quote messages were dropped as late", late_count)
        return late_count

    def _pass_on(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        seen_keys = self._keys.into(batch_id)
        prev_batch_max = lit(
            self._tallies.read(only=batch_id - 1).agg(F.max("clock")).first()[0]
        ).cast("long")
        partitioned_df = batch_df.repartitionByRange("message_id").withColumn(
            "range", spark_partition_id()
        )
        quotes = _with_prior_max_event_time(
            write_parquet(partitioned_df, f"{self._folder}/batch_in_hand"),
            prev_batch_max,
        )
        is_late = self._is_behind(col("clock_before"))
        max_event_time, late_count = quotes.agg(
            greatest(F.max("clock"), prev_batch_max), count_if(is_late)
        ).first()

        deduplicated_df = deduplicate_by_key(
            quotes.filter(~is_late).select(*as_struct(_QUOTE_SCHEMA).names),
            TICK_KEY,
            "message_id",
        )
        self._output.put(
            deduplicated_df.join(seen_keys, list(TICK_KEY), "left_anti"), batch_id
        )
        updated_keys = seen_keys.union(
            self._output.read(only=batch_id).select(*TICK_KEY)
        )
        self._keys.leave(
            updated_keys.filter(~self._is_behind(lit(max_event_time).cast("long"))),
            batch_id,
        )
        self._tallies.put(
            create_local_dataframe(
                spark, [(max_event_time, late_count)], self._tallies.schema
            ),
            batch_id,
        )

    def _is_behind(self, max_event_time: Column) -> Column:
        return holds(unix_micros("window_start") + self._delay_micros <= max_event_time)


def _with_prior_max_event_time(
    partitioned_df: DataFrame, prev_batch_max: Column
) -> DataFrame:
    """Add ``clock_before``, the maximum ``clock`` over earlier rows in the ID range and earlier ranges and batches."""

    def max_over_preceding(*partition_cols: str, order_col: str) -> Column:
        return F.max("clock").over(
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    range_max_df = partitioned_df.groupBy("range").agg(F.max("clock").alias("clock"))
    prior_range_max_df = broadcast(
        range_max_df.select(
            "range", max_over_preceding(order_col="range").alias("carried")
        )
    )
    prior_max = greatest(
        max_over_preceding("range", order_col="message_id"), "carried", prev_batch_max
    )
    return partitioned_df.join(prior_range_max_df, "range").withColumn(
        "clock_before", prior_max
    )


class AsReceivedSummary:
    """Point-in-time quote summaries as of each five-minute refresh. Late quotes never update a past summary.

    Messages are ordered by arrival time, so a refresh is finalized and written once, as soon as a later
    message is seen. State retains only the quotes that can contribute to a future refresh.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._final = BatchOutput(spark, f"{folder}/summaries", _SUMMARY_SCHEMA)
        self._closing = BatchOutput(spark, f"{folder}/closing", _SUMMARY_SCHEMA)
        self._open = BatchState(
            spark,
            f"{folder}/open",
            f"{_QUOTE_SCHEMA}, received_at timestamp, done_through timestamp",
        )
        self._progress = f"{folder}/progress"

    def job(self, messages: DataFrame) -> StreamJob:
        """Build the job that summarizes a stream of messages ordered by ``received_at``, then ``message_id``."""
        quotes = filter_valid_quotes(decode_quotes(messages)).select(
            *TICK_KEY, "message_id", "avg_price", "received_at"
        )
        last_missed_refresh = floor_time("received_at", FIVE_MINUTES)
        return StreamJob(
            quotes.withColumn("done_through", last_missed_refresh),
            self._advance,
            self._progress,
        )

    def close(self) -> None:
        """Flush the remaining refreshes at the end of the topic, until the trailing-hour window is empty.

        If the stream resumes, its next batch supersedes these rows.
        """
        for last_batch_id in self._final.batches()[-1:]:
            self._closing.put(
                _summarize_due_refreshes(
                    self._open.into(last_batch_id + 1), due=lit(True)
                ),
                last_batch_id,
            )

    def read(self) -> DataFrame:
        """Return the stored summaries."""
        return self._final.read().unionByName(
            self._closing.read(only=max(self._final.batches(), default=-1))
        )

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        combined_df = self._open.into(batch_id).unionByName(batch_df)
        quotes = deduplicate_by_key(
            combined_df, TICK_KEY, struct("received_at", "message_id")
        ).persist()
        try:
            latest_refresh_seconds = quotes.agg(
                unix_seconds(F.max("done_through"))
            ).first()[0]
            latest_refresh = timestamp_seconds(lit(latest_refresh_seconds).cast("long"))
            self._final.put(
                _summarize_due_refreshes(
                    quotes, due=col("summary_time") <= latest_refresh
                ),
                batch_id,
            )
            retained_quotes = quotes.filter(
                col("window_start") >= shift_time(latest_refresh, FIVE_MINUTES - HOUR)
            )
            self._open.leave(
                retained_quotes.withColumn("done_through", latest_refresh), batch_id
            )
        finally:
            quotes.unpersist()


def _summarize_due_refreshes(quotes: DataFrame, due: Column) -> DataFrame:
    """Summarize the refreshes matching ``due``. A quote only contributes to refreshes after its ``done_through``."""
    digests = compute_digests(
        quotes,
        [
            *SYMBOL_KEYS,
            floor_time("window_start", FIVE_MINUTES).alias("slot"),
            "done_through",
        ],
    )
    eligible_digests = explode_by_refresh(digests).filter(
        due & (col("summary_time") > col("done_through"))
    )
    return with_price_metrics(merge_by_refresh(eligible_digests)).select(
        *as_struct(_SUMMARY_SCHEMA).names
    )

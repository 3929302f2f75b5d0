"""Command-line interface: ``python -m tickweave <job> ...`` or ``spark-submit tickweave/__main__.py <job> ...``."""

from __future__ import annotations

import argparse
import logging
import signal
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickweave import schemas
from tickweave.functions.clock import DayRange
from tickweave.operators.datasets import DEFAULT_CHAIN, DEFAULT_SYMBOL
from tickweave.operators.feeds import QUOTE_FEED, encode_quotes, feed_messages
from tickweave.operators.market_features import SPIKE_QUANTILE
from tickweave.operators.pair_statistics import RISK_QUANTILE
from tickweave.operators.predictions import BOOSTED_TREES, RANDOM_FOREST
from tickweave.plans import (
    chain,
    daily_chain,
    dashboards,
    hourly_risk,
    live_market,
    market,
    research,
)
from tickweave.plans.market_service import MarketService
from tickweave.plans.stages import StageFailedError
from tickweave.queries.catalog import all_queries
from tickweave.session import build_session
from tickweave.settings import (
    MissingSettingsError,
    require_settings,
    get_section,
    session_settings,
)
from tickweave.sources.archives import ArchiveSelection
from tickweave.sources.database import Database
from tickweave.sources.files import export_csv, write_parquet
from tickweave.sources.serving import open_store
from tickweave.sources.tick_table import DatabaseTickTable, FolderTickTable, TickTable
from tickweave.sources.topics import stream_topic, write_lines, write_topic
from tickweave.streaming.jobs import stream_parquet

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status: 1 if a stage failed or a setting or table is missing."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickweave").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"tickweave-{arguments.job}"
    )
    try:
        arguments.run(spark, arguments, session_settings(spark) | dict(arguments.set))
    except (
        StageFailedError,
        MissingSettingsError,
        dashboards.MissingTableError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _run_daily(
    spark: SparkSession, arguments: argparse.Namespace, settings: Mapping[str, str]
) -> None:
    job = daily_chain.DailyChainJob(
        spark,
        source=arguments.source,
        ticks=_create_tick_table(spark, settings).read(),
        output=arguments.output,
        store=open_store(spark, settings),
        folders=DayRange(arguments.start, arguments.days),
        chain_name=arguments.chain,
        symbol=arguments.symbol,
    )
    job.run(arguments.skip)


def _run_hourly(
    spark: SparkSession, arguments: argparse.Namespace, settings: Mapping[str, str]
) -> None:
    job = hourly_risk.HourlyRiskJob(
        spark,
        source=arguments.source,
        archives=arguments.archives,
        output=arguments.output,
        store=open_store(spark, settings),
        folders=DayRange(arguments.start, arguments.days),
        chain_name=arguments.chain,
        symbol=arguments.symbol,
        spike_quantile=arguments.spike_quantile,
        risk_quantile=arguments.risk_quantile,
        published_model=arguments.model,
    )
    job.run(arguments.skip, arguments.rebuild_chain)


def _run_research(
    spark: SparkSession, arguments: argparse.Namespace, settings: Mapping[str, str]
) -> None:
    job = research.ResearchJob(
        spark, arguments.source, arguments.archives, arguments.output, arguments.chain
    )
    job.run(arguments.skip)


def _run_live(
    spark: SparkSession, arguments: argparse.Namespace, settings: Mapping[str, str]
) -> None:
    quotes_df = _read_quote_stream(spark, arguments, settings)
    frames_df = stream_parquet(spark, arguments.frames, schemas.SOCKET_FRAMES)
    job = live_market.LiveMarketJob(
        waiting=lambda feed: [quotes_df if feed == QUOTE_FEED else frames_df],
        assets=spark.read.schema(schemas.ASSETS).parquet(arguments.assets),
        ticks=_create_tick_table(spark, settings),
        store=open_store(spark, settings),
        folder=arguments.output,
    )
    with _handle_termination_signals(job.stop):
        job.run(
            arguments.cycles,
            arguments.refresh_time,
            arguments.interval,
            arguments.retry,
        )


def _run_service(
    spark: SparkSession, arguments: argparse.Namespace, settings: Mapping[str, str]
) -> None:
    quotes_df = _read_quote_stream(spark, arguments, settings)
    frames_df = stream_parquet(spark, arguments.frames, schemas.SOCKET_FRAMES)
    service = MarketService(
        assets=spark.read.schema(schemas.ASSETS).parquet(arguments.assets),
        ticks=_create_tick_table(spark, settings),
        store=open_store(spark, settings),
        folder=arguments.output,
        interval_seconds=arguments.interval,
        retry_seconds=arguments.retry,
        settle_seconds=arguments.settle,
    )
    with _handle_termination_signals(service.stop):
        service.serve(feed_messages(quotes_df).union(feed_messages(frames_df)))


def _run_view(
    spark: SparkSession, arguments: argparse.Namespace, settings: Mapping[str, str]
) -> None:
    tick_table = (
        _create_tick_table(spark, settings) if get_section(settings, "ticks.") else None
    )
    dashboard = dashboards.Dashboard(
        open_store(spark, settings), tick_table, arguments.symbol
    )
    view_df = dashboard.view(arguments.name, arguments.series)
    if arguments.csv:
        export_csv(view_df, arguments.csv, ["time"])
    else:
        view_df.show(truncate=False)


@contextmanager
def _handle_termination_signals(stop: Callable[[], None]) -> Iterator[None]:
    previous_handlers = {
        sig: signal.signal(sig, lambda *_: stop())
        for sig in (signal.SIGTERM, signal.SIGINT)
    }
    try:
        yield
    finally:
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)


def _run_load_bars(
    spark: SparkSession, arguments: argparse.Namespace, settings: Mapping[str, str]
) -> None:
    selection = ArchiveSelection(
        arguments.symbols, arguments.first_month, arguments.last_month
    )
    market.load_hourly_bars(spark, arguments.archives, arguments.output, selection)


def _run_backfill(
    spark: SparkSession, arguments: argparse.Namespace, settings: Mapping[str, str]
) -> None:
    history_df = spark.read.schema(schemas.STOCK_HISTORY).parquet(arguments.history)
    market.backfill_stock_history(
        history_df, _create_tick_table(spark, settings), arguments.report
    )


def _run_publish_quotes(
    spark: SparkSession, arguments: argparse.Namespace, settings: Mapping[str, str]
) -> None:
    quotes_df = spark.read.schema(schemas.TICKS).parquet(arguments.polled)
    messages_df = encode_quotes(
        quotes_df, spark.read.schema(schemas.ASSETS).parquet(arguments.assets)
    )
    if arguments.lines:
        write_lines(messages_df, arguments.lines)
    else:
        require_settings(settings, "kafka.servers")
        write_topic(messages_df, settings["kafka.servers"], arguments.quote_topic)


def _run_query(
    spark: SparkSession, arguments: argparse.Namespace, settings: Mapping[str, str]
) -> None:
    result_df = all_queries()[arguments.name](spark, arguments.data)
    (
        write_parquet(result_df, arguments.output) if arguments.output else result_df
    ).show(truncate=False)


def _create_tick_table(spark: SparkSession, settings: Mapping[str, str]) -> TickTable:
    if settings.get("ticks.table"):
        return DatabaseTickTable(
            Database.from_settings(spark, settings), settings["ticks.table"]
        )
    require_settings(settings, "ticks.folder")
    return FolderTickTable(
        spark, settings["ticks.folder"], settings.get("ticks.history")
    )


def _read_quote_stream(
    spark: SparkSession, arguments: argparse.Namespace, settings: Mapping[str, str]
) -> DataFrame:
    if arguments.quotes:
        return stream_parquet(spark, arguments.quotes, schemas.QUOTE_MESSAGES)
    require_settings(settings, "kafka.servers")
    return stream_topic(spark, settings["kafka.servers"], arguments.quote_topic)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickweave", description="Chain, market and volatility risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(
        name: str, handler: Callable[..., None], summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            type=_parse_setting,
            metavar="NAME=VALUE",
            help="a setting",
        )
        return subparser

    daily = add_job(
        "daily",
        _run_daily,
        "daily chain metrics, their fusion with prices, and the price model",
    )
    _add_chain_options(daily, chain.DEFAULT_WEEK, daily_chain.STAGES)

    hourly = add_job(
        "hourly",
        _run_hourly,
        "the hourly dataset, model comparisons and published risk predictions",
    )
    _add_chain_options(hourly, chain.DEFAULT_HISTORY, hourly_risk.STAGES[1:])
    hourly.add_argument(
        "--archives", required=True, help="folder of monthly bar archives"
    )
    hourly.add_argument(
        "--rebuild-chain",
        action="store_true",
        help="rebuild the chain features from raw transactions",
    )
    hourly.add_argument(
        "--spike-quantile",
        type=float,
        default=SPIKE_QUANTILE,
        help="moves from here on are spikes",
    )
    hourly.add_argument(
        "--risk-quantile",
        type=float,
        default=RISK_QUANTILE,
        help="volatility from here on is high",
    )
    hourly.add_argument(
        "--model",
        choices=[BOOSTED_TREES, RANDOM_FOREST],
        default=BOOSTED_TREES,
        help="to publish",
    )

    research_parser = add_job(
        "research",
        _run_research,
        "chain features, daily returns and their correlations, with CSV exports",
    )
    _add_stage_options(research_parser, research.STAGES)
    research_parser.add_argument(
        "--archives", required=True, help="folder of monthly archives of daily bars"
    )

    live = add_job(
        "live",
        _run_live,
        "in cycles: three feeds into the tick table, then the trailing-hour summaries",
    )
    _add_feed_options(live)
    live.add_argument(
        "--refresh-time",
        type=datetime.fromisoformat,
        help="time of the first refresh; default now",
    )
    live.add_argument(
        "--cycles", type=int, help="stop after so many refreshes; default never"
    )

    service = add_job(
        "service",
        _run_service,
        "the live job with feeds that run between and during refreshes",
    )
    _add_feed_options(service)
    service.add_argument(
        "--settle",
        type=int,
        default=30,
        help="seconds to wait for messages in flight (%(default)s)",
    )

    view = add_job(
        "view",
        _run_view,
        "a dashboard view, or one series of it, from the serving tables",
    )
    view.add_argument(
        "name", choices=dashboards.VIEWS, metavar="NAME", help="one of: %(choices)s"
    )
    view.add_argument("--series", help="one series of the view; default all")
    view.add_argument(
        "--symbol",
        default=DEFAULT_SYMBOL,
        help="pair that prices the coin (%(default)s)",
    )
    view.add_argument(
        "--csv",
        help="folder to overwrite with all rows in time order; default show the first",
    )

    load_bars = add_job(
        "load-bars", _run_load_bars, "type the hourly bars of monthly archives"
    )
    load_bars.add_argument(
        "--archives", required=True, help="folder of monthly bar archives"
    )
    load_bars.add_argument(
        "--output", required=True, help="Parquet folder to overwrite with the bars"
    )
    load_bars.add_argument(
        "--symbols", nargs="+", default=(), help="pairs to load; default all"
    )
    load_bars.add_argument(
        "--first-month", metavar="YYYY-MM", help="default the earliest"
    )
    load_bars.add_argument("--last-month", metavar="YYYY-MM", help="default the latest")

    backfill = add_job(
        "backfill",
        _run_backfill,
        "fill holes in the tick table from pulled stock history",
    )
    backfill.add_argument(
        "--history", required=True, help="table of pulled five-minute closes"
    )
    backfill.add_argument(
        "--report", required=True, help="folder for the usable rows per symbol"
    )

    publish = add_job(
        "publish-quotes",
        _run_publish_quotes,
        "send polled Asian quotes as JSON messages",
    )
    publish.add_argument(
        "--polled",
        required=True,
        help="table of polled quotes, in the columns of ticks",
    )
    publish.add_argument(
        "--assets",
        required=True,
        help="table of asset descriptions, which names the indices",
    )
    sink_group = publish.add_mutually_exclusive_group(required=True)
    sink_group.add_argument(
        "--lines", help="folder to overwrite with one message per line"
    )
    sink_group.add_argument("--quote-topic", help="Kafka topic to send the messages to")

    query = add_job(
        "query",
        _run_query,
        "run one query over a folder of the input tables and show its first rows",
    )
    query.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument(
        "--output", help="Parquet folder to overwrite with the whole result"
    )
    return parser


def _add_feed_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--quotes", help="folder in which quote messages arrive")
    source_group.add_argument("--quote-topic", help="Kafka topic of the quote messages")
    parser.add_argument(
        "--frames", required=True, help="folder in which socket frames arrive"
    )
    parser.add_argument(
        "--assets", required=True, help="table of asset descriptions and watchlists"
    )
    parser.add_argument("--output", required=True, help="folder for the job's progress")
    parser.add_argument(
        "--interval",
        type=int,
        default=live_market.REFRESH_SECONDS,
        help="seconds between refreshes",
    )
    parser.add_argument(
        "--retry",
        type=float,
        default=live_market.RETRY_SECONDS,
        help="seconds to wait after a failure",
    )


def _add_chain_options(
    parser: argparse.ArgumentParser, default_range: DayRange, stages: Sequence[str]
) -> None:
    _add_stage_options(parser, stages)
    parser.add_argument(
        "--start",
        type=date.fromisoformat,
        default=default_range.start,
        help="first day folder (%(default)s)",
    )
    parser.add_argument(
        "--days",
        type=int,
        default=default_range.days,
        help="number of day folders (%(default)s)",
    )
    parser.add_argument(
        "--symbol",
        default=DEFAULT_SYMBOL,
        help="pair that prices its coin (%(default)s)",
    )


def _add_stage_options(parser: argparse.ArgumentParser, stages: Sequence[str]) -> None:
    parser.add_argument(
        "--source",
        required=True,
        help="raw transactions: chain=/s3_date= folders, or date= folders",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the results of the stages"
    )
    parser.add_argument(
        "--chain", default=DEFAULT_CHAIN, help="chain to follow (%(default)s)"
    )
    parser.set_defaults(skip=[])
    for stage in stages:
        parser.add_argument(
            f"--skip-{stage}",
            dest="skip",
            action="append_const",
            const=stage,
            help="keep what it stored",
        )


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("a setting is written NAME=VALUE")
    return name, value

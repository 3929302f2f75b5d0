"""Price bar queries: archives, per-pair features and labels, train/test splits, thresholds and hourly datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickweave.models.pooled import scale_features
from tickweave.operators import market_features, pair_statistics
from tickweave.operators.bars import profile_archives
from tickweave.operators.datasets import split_labelled_hours
from tickweave.operators.market_features import (
    DIRECTION_LABEL,
    MARKET_FEATURES,
    ABS_RETURN_LABEL,
    SPIKE_LABEL,
    VOLATILITY_LABEL,
    apply_per_pair,
)
from tickweave.operators.series import Series
from tickweave.operators.splits import SEED, TRAIN_FRACTION, split_by_hash
from tickweave.plans import market
from tickweave.queries.chain import hourly_chain_features
from tickweave.queries.inputs import stage_archive_tree
from tickweave.sources.files import read_table
from tickweave.workspace import create_scratch_dir

_BAR_KEY = ("symbol", "hour_bucket")


def kline_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed hourly bars from the CSV archives, deduplicated by symbol and hour."""
    return market.load_hourly_bars(
        spark, stage_archive_tree(spark, data_dir), create_scratch_dir(spark, "bars")
    )


def kline_archive_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each monthly archive: total, unparseable and duplicate line counts, distinct bars and time range."""
    return profile_archives(read_table(spark, data_dir, "kline_rows"))


def daily_close_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily closes with same-day and next-day returns."""
    output_dir = create_scratch_dir(spark, "daily-returns")
    return market.build_daily_returns(
        read_table(spark, data_dir, "kline_rows"),
        f"{output_dir}/parquet",
        f"{output_dir}/csv",
    )


def pair_return_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eleven market features for each bar."""
    features = apply_per_pair(
        _read_bars(spark, data_dir), market_features.with_features
    )
    return features.select(*_BAR_KEY, "market_close", *MARKET_FEATURES)


def pair_forward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's next-day return, direction and spike label, with its pair's exact spike threshold."""

    def with_labels(bars: DataFrame, series: Series) -> DataFrame:
        return market_features.with_spike_labels(
            market_features.with_forward_returns(bars, series), series
        )

    labels = apply_per_pair(
        _read_bars(spark, data_dir).select(*_BAR_KEY, "close"), with_labels
    )
    return labels.select(
        *_BAR_KEY,
        "next_24h_close",
        "next_24h_log_return",
        ABS_RETURN_LABEL,
        DIRECTION_LABEL,
        "volatility_threshold",
        SPIKE_LABEL,
    )


def pair_realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's hourly return and the realized volatility over the next 24 bars."""
    targets = apply_per_pair(
        _read_bars(spark, data_dir), market_features.with_features_and_volatility
    )
    return targets.select(*_BAR_KEY, "market_return_1h", VOLATILITY_LABEL)


def seeded_split(
    spark: SparkSession, data_dir: str, share: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Assign each bar to the train or test set using a deterministic hash split."""
    return split_by_hash(
        market_features.select_market_columns(_read_bars(spark, data_dir)).select(
            *_BAR_KEY
        ),
        _BAR_KEY,
        share,
        seed,
    )


def feature_vector_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors for complete rows, both raw and scaled by the training set's standard deviation."""
    return scale_features(pair_return_features(spark, data_dir))


def direction_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's class balance in a chronological train/test split, and its majority-class baseline accuracy."""
    return pair_statistics.compute_direction_balance(_read_bars(spark, data_dir))


def spike_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the upper quartile of absolute 24-hour returns for each pair."""
    return pair_statistics.estimate_spike_thresholds(_read_bars(spark, data_dir))


def risk_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pair's high-risk volatility threshold on the training set, and report how often test rows reach it."""
    return pair_statistics.estimate_risk_thresholds(_read_bars(spark, data_dir))


def anomaly_volatility_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair's volatility after anomalous and normal hours of chain activity."""
    return pair_statistics.compare_volatility_after_anomalies(
        _read_bars(spark, data_dir), hourly_chain_features(spark, data_dir)
    )


def hourly_ml_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the default symbol's hourly dataset of chain and market features with next-day direction and spike labels."""
    chain_features = hourly_chain_features(spark, data_dir)
    return market.build_hourly_dataset(
        chain_features,
        _read_bars(spark, data_dir),
        create_scratch_dir(spark, "dataset"),
    )


def hourly_holdout_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronologically split hourly rows that have a forward return, and label spikes with the training-set threshold."""
    return split_labelled_hours(hourly_ml_dataset(spark, data_dir))


def all_pairs_ml_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly dataset for all pairs and return one profile row per pair."""
    chain_features = hourly_chain_features(spark, data_dir)
    return market.build_all_pairs_dataset(
        chain_features,
        _read_bars(spark, data_dir),
        create_scratch_dir(spark, "dataset"),
    )


def _read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_bars")

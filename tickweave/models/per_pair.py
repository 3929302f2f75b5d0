"""Fit one logistic spike model per trading pair, training all pairs in parallel.

One ``spark.ml`` fit per pair would launch dozens of jobs for each of thousands of pairs. Instead, each pair's
training rows are assigned round-robin to blocks of bounded size. Single-block pairs are solved within one task.
Multi-block pairs take Newton steps together, with one job per step summing the terms of their blocks.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    ceil,
    col,
    count,
    explode,
    lit,
    sequence,
    stddev_samp,
    when,
)
from pyspark.sql.types import StructType

from tickweave.functions.numbers import indicator, is_finite
from tickweave.models import newton
from tickweave.models.examples import spike_examples
from tickweave.models.fitting import get_training_rows
from tickweave.models.logistic import L2_PENALTY, sigmoid
from tickweave.operators.market_features import MARKET_FEATURES, apply_per_pair
from tickweave.operators.series import Series, get_max_unsplit_rows
from tickweave.operators.splits import split_by_time
from tickweave.sources.files import write_parquet
from tickweave.workspace import materialize

log = logging.getLogger(__name__)

# Pickle the solver module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(newton)

MIN_EXAMPLES = 10
_FEATURES = list(MARKET_FEATURES)


def fit_pair_models(bars: DataFrame, report_dir: str) -> DataFrame:
    """Fit each pair's model on the earliest 80 percent of its examples, then score all of its examples.

    Pairs that cannot be fitted or do not converge are not scored. They are
    written to ``report_dir`` along with the reason they were skipped.
    """

    def split_examples(df: DataFrame, series: Series) -> DataFrame:
        return split_by_time(spike_examples(df, series), ["hour_bucket"], series)

    num_blocks = ceil(col("row_count") / get_max_unsplit_rows(bars.sparkSession))
    examples = materialize(
        apply_per_pair(bars, split_examples).withColumn("blocks", num_blocks),
        "pair-examples",
    )
    pair_stats = materialize(_compute_pair_stats(examples), "pairs")
    states = _fit_pairs(
        get_training_rows(examples),
        _initialize_fits(pair_stats.where(col("reason").isNull())),
    )
    _report_skipped(
        bars,
        pair_stats.join(states.select("symbol", "done"), "symbol", "left"),
        report_dir,
    )
    return _score(examples, states.where("done"))


def _report_skipped(bars: DataFrame, pair_stats: DataFrame, report_dir: str) -> None:
    failure_reason = when(col("blocks").isNull(), "no examples").when(
        ~col("done"), "did not converge"
    )
    skip_reason = failure_reason.otherwise(col("reason"))
    all_pairs = bars.select("symbol").distinct().join(pair_stats, "symbol", "left")
    skipped_df = write_parquet(
        all_pairs.select("symbol", skip_reason.alias("reason")).dropna(), report_dir
    )
    log.info(
        "%d pairs were skipped as untrainable; they are listed in %s",
        skipped_df.count(),
        report_dir,
    )


def _compute_pair_stats(examples: DataFrame) -> DataFrame:
    """Compute each pair's training feature statistics and the ``reason`` it cannot be fitted, if any."""
    label, *features = (
        when(~col("is_test"), col(name)) for name in ("label", *_FEATURES)
    )
    skip_reason = when(count("*") < MIN_EXAMPLES, "too few examples").when(
        F.min(label) == F.max(label), "one label"
    )
    return examples.groupBy("symbol", "blocks").agg(
        count(label).alias("train_rows"),
        array(*(_finite_or_zero(avg(feature)) for feature in features)).alias("mean"),
        array(
            *(_finite_or_zero(F.pow(stddev_samp(feature), -1)) for feature in features)
        ).alias("scale"),
        skip_reason.alias("reason"),
    )


def _finite_or_zero(statistic: Column) -> Column:
    """Replace a null or non-finite statistic with 0. A scale of 0 excludes the feature from the model."""
    return when(is_finite(statistic), statistic).otherwise(0.0)


def _initialize_fits(pair_stats: DataFrame) -> DataFrame:
    zeros = array_repeat(lit(0.0), len(_FEATURES) + 1)
    initial_state = {
        "weights": zeros,
        "objective": lit(math.inf),
        "trial": zeros,
        "done": lit(False),
    }
    return pair_stats.drop("reason").withColumns(initial_state)


def _fit_pairs(train_df: DataFrame, states: DataFrame) -> DataFrame:
    def solve(state: dict, block_pdf: pd.DataFrame) -> dict:
        return newton.solve(
            state,
            block_pdf[_FEATURES].to_numpy(),
            block_pdf["label"].to_numpy(),
            L2_PENALTY,
        )

    is_single_block = col("blocks") == 1
    single_block_states = _map_blocks(
        train_df.where(is_single_block),
        states.where(is_single_block),
        solve,
        states.schema,
    )
    multi_block_states = states.where(~is_single_block)
    for _ in range(newton.MAX_STEPS):
        active_states = multi_block_states.where(~col("done"))
        if active_states.isEmpty():
            break
        multi_block_states = materialize(
            multi_block_states.where("done").unionByName(
                _run_newton_step(train_df.where(~is_single_block), active_states)
            ),
            "fits",
        )
    return materialize(single_block_states.unionByName(multi_block_states), "fits")


def _run_newton_step(train_df: DataFrame, states: DataFrame) -> DataFrame:
    """Run one Newton step for pairs whose training rows span multiple blocks."""

    def compute_terms(state: dict, block_pdf: pd.DataFrame) -> dict:
        block_terms = newton.compute_block_terms(
            state, block_pdf[_FEATURES].to_numpy(), block_pdf["label"].to_numpy()
        )
        return {"symbol": state["symbol"], "terms": block_terms}

    def update_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                [
                    newton.advance(state, state.pop("terms"), L2_PENALTY)
                    for state in batch.to_dict("records")
                ]
            )

    terms_sum = vector_to_array(Summarizer.sum(array_to_vector(col("terms")))).alias(
        "terms"
    )
    pair_totals = (
        _map_blocks(
            train_df, states, compute_terms, "symbol string, terms array<double>"
        )
        .groupBy("symbol")
        .agg(terms_sum)
    )
    return states.join(pair_totals, "symbol").mapInPandas(update_states, states.schema)


def _map_blocks(
    train_df: DataFrame,
    states: DataFrame,
    block_fn: Callable[[dict, pd.DataFrame], dict],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``block_fn`` to each training block of the pairs in ``states``, returning one row per block."""

    def apply_to_block(
        block_pdf: pd.DataFrame, state_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        return pd.DataFrame(
            [
                block_fn(state, block_pdf)
                for state in state_pdf.drop(columns="block").to_dict("records")
            ]
        )

    blocks_df = train_df.select(
        "symbol", (col("row_num") % col("blocks")).alias("block"), "label", *_FEATURES
    )
    replicated_states = states.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    return (
        blocks_df.groupBy("symbol", "block")
        .cogroup(replicated_states.groupBy("symbol", "block"))
        .applyInPandas(apply_to_block, schema)
    )


def _score(examples: DataFrame, states: DataFrame) -> DataFrame:
    weights = col("weights")
    mean = col("mean")
    scale = col("scale")
    terms = (
        (col(name) - mean[index]) * scale[index] * weights[index]
        for index, name in enumerate(_FEATURES)
    )
    probability = sigmoid(sum(terms, start=weights[len(_FEATURES)]))
    scored_df = examples.join(states, "symbol").select(
        "symbol",
        "hour_bucket",
        "is_test",
        "label",
        "objective",
        probability.alias("spike_probability"),
    )
    return scored_df.withColumn("prediction", indicator(col("spike_probability") > 0.5))

"""Replay stored logs as streams of ordered, bounded-size batches."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, percentile_approx, size
from pyspark.sql.types import StructType

from tickweave.sources.filesystem import move, list_partition_values
from tickweave.streaming.jobs import stream_parquet
from tickweave.workspace import create_scratch_dir

DEFAULT_BATCH_ROWS = 20_000_000


@dataclass(frozen=True)
class ReplaySource:
    """A Parquet source with a transform that selects the rows and columns a consumer needs."""

    path: str
    schema: StructType | str
    used: Callable[[DataFrame], DataFrame] = lambda df: df


class _FileStats(NamedTuple):
    first: int
    last: int
    rows: int
    log_path: str
    folder: str
    name: str


def replay(
    spark: SparkSession,
    sources: Sequence[ReplaySource],
    order_col: str,
    batch_rows: int = DEFAULT_BATCH_ROWS,
) -> Iterator[DataFrame]:
    """Yield one stream per batch, replaying the sources in order of the numeric or timestamp column ``order_col``.

    Drain each stream, using the same checkpoint location, before requesting the next. If whole files can be grouped
    into non-overlapping batches of at most ``batch_rows``, they are streamed in place. Otherwise the selected
    rows are split at quantiles, in one parallel pass without a shuffle, and staged in a scratch directory.
    """
    source_dfs = [
        source.used(spark.read.schema(source.schema).parquet(source.path))
        for source in sources
    ]
    files = sorted(
        file
        for source, df in zip(sources, source_dfs, strict=True)
        for file in _collect_file_stats(source, df, order_col)
    )
    batches = _pack_files_into_batches(files, batch_rows)
    has_one_dir_per_source = len(
        {(file.log_path, file.folder) for file in files}
    ) == len({file.log_path for file in files})
    if has_one_dir_per_source and all(_rows(batch) <= batch_rows for batch in batches):
        for batch in batches:
            yield reduce(
                DataFrame.unionByName,
                (_stream_files(spark, source, batch) for source in sources),
            )
    else:
        yield from _iter_staged_batches(
            reduce(DataFrame.unionByName, source_dfs),
            order_col,
            math.ceil(_rows(files) / batch_rows),
        )


def _collect_file_stats(
    source: ReplaySource, df: DataFrame, order_col: str
) -> Iterator[_FileStats]:
    sort_key = coalesce(col(order_col).cast("long"), lit(-(2**63)))
    grouped_by_file = df.select("_metadata.file_path", sort_key.alias("at")).groupBy(
        "file_path"
    )
    for path, *stats in grouped_by_file.agg(
        F.min("at"), F.max("at"), count("*")
    ).collect():
        yield _FileStats(*stats, source.path, *unquote(path).rsplit("/", 1))


def _pack_files_into_batches(
    files: Sequence[_FileStats], batch_rows: int
) -> list[list[_FileStats]]:
    """Group sorted files with overlapping ranges, then pack the groups into batches in order without splitting any."""
    groups: list[list[_FileStats]] = []
    max_end = -math.inf
    for file in files:
        if file.first > max_end:
            groups.append([])
        groups[-1].append(file)
        max_end = max(max_end, file.last)
    batches: list[list[_FileStats]] = []
    remaining_capacity = 0
    for group in groups:
        if _rows(group) > remaining_capacity:
            batches.append([])
            remaining_capacity = batch_rows
        batches[-1] += group
        remaining_capacity -= _rows(group)
    return batches


def _stream_files(
    spark: SparkSession, source: ReplaySource, batch: Sequence[_FileStats]
) -> DataFrame:
    source_files = [file for file in batch if file.log_path == source.path]
    escaped_names = ",".join(
        re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", file.name) for file in source_files
    )
    pattern = (
        f"{source_files[0].folder}/{{{escaped_names}}}"
        if source_files
        else create_scratch_dir(spark, "no-files")
    )
    return source.used(stream_parquet(spark, pattern, source.schema, one_batch=True))


def _iter_staged_batches(
    df: DataFrame, order_col: str, parts: int
) -> Iterator[DataFrame]:
    spark = df.sparkSession
    sort_key = col(order_col).cast("long")
    staging_dir = create_scratch_dir(spark, "replay")
    quantiles = [part / parts for part in range(1, parts + 1)]
    upper_bounds = (
        df.agg(percentile_approx(sort_key, quantiles, max(10_000, 10 * parts))).first()[
            0
        ]
        or []
    )
    partition_index = size(
        F.filter(
            lit(upper_bounds[:-1]).cast("array<long>"), lambda bound: bound < sort_key
        )
    )
    df.withColumn("part", partition_index).write.partitionBy("part").parquet(
        f"{staging_dir}/waiting"
    )
    for part in sorted(
        list_partition_values(spark, f"{staging_dir}/waiting", "part"), key=int
    ):
        move(spark, f"{staging_dir}/waiting/part={part}", f"{staging_dir}/inbox-{part}")
        yield stream_parquet(spark, f"{staging_dir}/inbox-*", df.schema, one_batch=True)


def _rows(files: Sequence[_FileStats]) -> int:
    return sum(file.rows for file in files)

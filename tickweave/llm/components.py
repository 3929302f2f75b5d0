"""Connected components by iterative star contraction (after Kiveris et al., 2014), materialized to shared storage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tickweave.llm.tasks import Batches, map_batches
from tickweave.workspace import materialize

_EDGES_SCHEMA = "high bigint, low bigint"
_CONTRACTION_BATCH_EDGES = 500_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest node, the ``root``, given integer edges with ``high`` > ``low``.

    Root nodes have no output row. Each iteration contracts bounded batches of edges into stars, then redirects every
    edge to the smallest neighbor of its low endpoint. Neither step adds edges or collects all the edges of a
    high-degree node in one task.
    """
    while True:
        sorted_edges = edges.hint("rebalance", "high").sortWithinPartitions(
            "high", "low"
        )
        edges = materialize(
            map_batches(sorted_edges, _contract_edges, _EDGES_SCHEMA), "links"
        )
        nodes = materialize(_summarize_neighbors(edges), "nodes")
        parents = nodes.filter(col("root").isNotNull()).select("node", "root")
        if not nodes.filter("unsettled").count():
            return parents
        edges_with_parents = edges.join(parents, col("low") == col("node"), "left")
        edges = edges_with_parents.select("high", coalesce("root", "low").alias("low"))


def _summarize_neighbors(edges: DataFrame) -> DataFrame:
    """Return each node's smallest lower neighbor and whether it has any other neighbor besides that one."""
    lower_neighbors = edges.select(col("high").alias("node"), "low")
    higher_neighbors = edges.select(col("low").alias("node"), lit(None).cast("long"))
    not_converged = (F.min("low") < F.max("low")) | (
        count("low").between(1, count("*") - 1)
    )
    return (
        lower_neighbors.union(higher_neighbors)
        .groupBy("node")
        .agg(F.min("low").alias("root"), not_converged.alias("unsettled"))
    )


def _contract_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(np.column_stack([batch["high"], batch["low"]]))
        if sum(map(len, buffer)) >= _CONTRACTION_BATCH_EDGES:
            yield _to_star_edges(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(np.concatenate(buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Rewrite the edges so that each node points directly to the smallest node in its component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
    is_non_root = parent != np.arange(len(nodes))
    return pa.record_batch(
        {"high": nodes[is_non_root], "low": nodes[parent[is_non_root]]}
    )

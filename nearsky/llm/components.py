"""Distributed connected components using iterative local contraction."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, min_by, pmod, xxhash64

from nearsky.operators.joins import join_lookup
from nearsky.sources.files import empty_dataframe
from nearsky.workspace import stage

EDGES_PER_TASK = 1_000_000


def _contract_edges(links: pa.Table) -> pa.Table:
    """Map each endpoint in ``links`` to the node with the lowest priority value in its local component."""
    endpoints = np.concatenate([links["a"], links["b"]])
    nodes, first_indices, endpoints = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    priority = np.concatenate([links["a_priority"], links["b_priority"]])[first_indices]
    order = np.argsort(priority, kind="stable")
    nodes = nodes[order]
    priority = priority[order]
    endpoints = np.argsort(order)[endpoints].reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table(
        {"node": nodes, "root": nodes[parent], "priority": priority[parent]}
    )


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component label, leaving unmatched nodes unchanged."""
    joined = join_lookup(
        df,
        components.select("node", "component").toDF(column, "_new"),
        [column],
        "left",
    )
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in ``links`` (a, b) with its smallest reachable node as ``component``, ignoring self-loops.

    Each iteration hash-partitions the edges evenly across tasks, regardless of node degree. Each task
    contracts its local components, each node takes the lowest-ranked root from any task, and the
    resulting self-loops are dropped. Ranks are randomised on every iteration, so even a long chain
    converges in a logarithmic number of iterations.
    """
    links = stage(links.select("a", "b").filter("a != b"), "links")
    labels = empty_dataframe(links.sparkSession, "node bigint, component bigint")
    iteration = 0
    while n_edges := links.count():
        seed, n_tasks = lit(iteration), math.ceil(n_edges / links_per_task)
        ranked = links.withColumns(
            {f"{endpoint}_priority": xxhash64(endpoint, seed) for endpoint in "ab"}
        )
        partitioned = ranked.withColumn(
            "task", pmod(xxhash64("a", "b", seed), lit(n_tasks))
        ).groupBy("task")
        local_roots = partitioned.applyInArrow(
            _contract_edges, "node bigint, root bigint, priority bigint"
        )
        updates = stage(
            local_roots.groupBy("node").agg(
                min_by("root", "priority").alias("component")
            ),
            "moves",
        )
        labels = (
            stage(relabel(labels, "component", updates), "labels")
            if iteration
            else updates
        )
        if n_tasks == 1:
            break
        links = stage(
            relabel(relabel(links, "a", updates), "b", updates)
            .filter("a != b")
            .distinct(),
            "links",
        )
        iteration += 1
    min_nodes = labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
    return relabel(labels, "component", min_nodes)

"""Connected components by randomised contraction, with one shuffle per iteration.

Each task finds the components of its local edges and emits a ``(node, root)`` *proposal* for each node. Proposals
are then shuffled by node. If a node has several proposed roots, those roots are linked, and the new edges form
the contracted graph for the next iteration.

A task emits one proposal per node, so the edges of a high-degree node are never shuffled to one partition.
The number of proposals never grows, and because roots are chosen by a new hash in each iteration, a constant
fraction of the proposals is eliminated each time, even on long chains.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, xxhash64

from clerkwork.operators import skew
from clerkwork.runtime.batches import is_group_start, rebatch_by_group
from clerkwork.runtime.scratch import keep_only_result, materialize

log = logging.getLogger(__name__)

# Number of edges or proposals that a task holds in memory at a time.
MERGE_ROWS = 1_000_000


@keep_only_result
def connected_groups(links: DataFrame) -> DataFrame:
    """Compute the connected components of an undirected graph with edges ``(a, b)``.

    Returns ``node``, ``group_id`` (the smallest node in the component) and ``group_size`` for every node with
    an edge to another node.
    """
    labels = label_nodes(links)
    components = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew.skew_join(labels, components, ["label"]).drop("label")


@keep_only_result
def label_nodes(links: DataFrame) -> DataFrame:
    """Return each ``node`` linked to another, with its component's arbitrary representative node as ``label``."""
    node_type = links.schema["a"].dataType.simpleString()
    schema = f"node {node_type}, root {node_type}, settled boolean"
    ranked = links.filter(col("a") != col("b")).select(
        "a", "b", xxhash64("a"), xxhash64("b")
    )
    proposals = materialize(
        ranked.toDF("a", "b", "rank_a", "rank_b").mapInArrow(_propose_roots, schema)
    )

    levels = []
    for iteration in count(1):
        partitioned = proposals.repartition("node").sortWithinPartitions("node")
        ranked = partitioned.select(
            "node", "root", xxhash64(lit(iteration), "root").alias("rank")
        )
        result = materialize(ranked.mapInArrow(_resolve_roots, schema))
        settled_count, pending_count = result.agg(
            count_if("settled"), count_if(~col("settled"))
        ).first()
        log.info("%d claims are left after %d contractions", pending_count, iteration)
        levels.append((result.filter("settled").select("node", "root"), settled_count))
        if not pending_count:
            break
        proposals = result.filter(~col("settled"))

    labels, _ = levels.pop()
    for roots, size in reversed(levels):
        join_fn = skew.skew_join if size >= skew.HOT_KEY_MIN_ROWS else type(roots).join
        joined = join_fn(
            roots,
            skew.force_shuffle_join(labels.toDF("root", "label")),
            ["root"],
            "left",
        )
        labels = joined.select("node", coalesce("label", "root"))
    return labels.toDF("node", "label")


def find_local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Map each node in ``0 .. size - 1`` to the smallest node in its component, given edges ``(a[i], b[i])``."""
    roots = np.arange(size)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        a, b = roots[a], roots[b]
        a, b = a[a != b], b[a != b]
    return roots


def _propose_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for links in rebatch_by_group(batches, [], MERGE_ROWS):
        indices = np.arange(len(links))
        ranks = np.concatenate([links["rank_a"], links["rank_b"]])
        yield _build_root_proposals(
            pa.concat_arrays([links["a"], links["b"]]),
            ranks,
            indices,
            indices + len(links),
        )


def _resolve_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign each node its first proposed root, and link conflicting roots proposed for the same node."""
    for proposals in rebatch_by_group(batches, ["node"], MERGE_ROWS):
        is_first = is_group_start(proposals, ["node"])
        yield _outcome(
            proposals["node"].filter(is_first),
            proposals["root"].filter(is_first),
            settled=True,
        )
        conflicts = np.flatnonzero(~is_first & is_group_start(proposals, ["root"]))
        yield _build_root_proposals(
            proposals["root"], proposals["rank"].to_numpy(), conflicts - 1, conflicts
        )


def _build_root_proposals(
    nodes: pa.Array, ranks: np.ndarray, a: np.ndarray, b: np.ndarray
) -> pa.RecordBatch:
    """Propose a root for each endpoint of ``(nodes[a[i]], nodes[b[i]])``: its component's lowest-ranked node."""
    rank_order = np.argsort(ranks)
    encoded = nodes.take(rank_order).dictionary_encode()
    local_ids = np.empty(len(nodes), np.int64)
    local_ids[rank_order] = encoded.indices
    roots = find_local_roots(len(encoded.dictionary), local_ids[a], local_ids[b])
    endpoints = np.union1d(local_ids[a], local_ids[b])
    return _outcome(
        encoded.dictionary.take(endpoints),
        encoded.dictionary.take(roots[endpoints]),
        settled=False,
    )


def _outcome(nodes: pa.Array, roots: pa.Array, settled: bool) -> pa.RecordBatch:
    return pa.record_batch(
        {"node": nodes, "root": roots, "settled": np.full(len(nodes), settled)}
    )

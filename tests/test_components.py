from __future__ import annotations

import os
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from clerkwork.operators import components
from clerkwork.operators.components import connected_groups, find_local_roots
from tests.support.compare import assert_rows


def compute_expected_components(edges: list[tuple]) -> list[tuple]:
    component_by_node: dict = {}
    for a, b in edges:
        if a != b and None not in (a, b):
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


@pytest.mark.parametrize("merge_rows", [2, 100, components.MERGE_ROWS])
def test_finds_components_of_path_star_and_random_graphs_at_any_merge_size(
    spark, monkeypatch, caplog, merge_rows
):
    monkeypatch.setattr(components, "MERGE_ROWS", merge_rows)
    caplog.set_level("INFO", components.__name__)
    rng = Random(3)
    path_edges = list(pairwise(f"c{number}" for number in rng.sample(range(400), 400)))
    star_edges = [("hub", f"h{number}") for number in range(200)]
    random_edges = [
        (f"t{rng.randrange(150)}", f"t{rng.randrange(150)}") for _ in range(100)
    ]
    edges = [
        *path_edges,
        *star_edges,
        *random_edges,
        ("x", "x"),
        ("x", None),
        ("", "😀"),
        ("😀", "～"),
        ("😀", ""),
    ]
    df = spark.createDataFrame(edges, "a STRING, b STRING")
    assert_rows(
        connected_groups(df.repartition(8, "a")), compute_expected_components(edges)
    )
    assert len(caplog.records) <= 2 * np.log2(len(edges))


def test_labels_skewed_component_and_keeps_only_final_checkpoint(
    spark, small_keys_are_hot
):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    ).removeprefix("file:")
    edges = [(0, node) for node in range(300)]
    existing_checkpoints = set(os.listdir(checkpoint_dir))
    assert_rows(
        connected_groups(spark.createDataFrame(edges, "a INT, b INT")),
        compute_expected_components(edges),
    )
    assert len(set(os.listdir(checkpoint_dir)) - existing_checkpoints) == 1


def test_local_root_is_minimum_node_in_component():
    a, b = np.random.default_rng(1).integers(500, size=(2, 300))
    expected_roots = {
        node: root for node, root, _ in compute_expected_components(list(zip(a, b)))
    }
    assert find_local_roots(500, a, b).tolist() == [
        expected_roots.get(node, node) for node in range(500)
    ]


def test_supports_numeric_node_ids(spark):
    edges = [(2**62, 1), (1, -4), (7, 8)]
    assert_rows(
        connected_groups(spark.createDataFrame(edges, "a BIGINT, b BIGINT")),
        compute_expected_components(edges),
    )

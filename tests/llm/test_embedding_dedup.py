from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from clerkwork.llm import embedding_dedup, linking
from clerkwork.llm.embedding_dedup import CosineMatcher, link_embeddings
from clerkwork.operators import skew
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    compute_components,
    create_df,
    with_clashing_columns,
)
from tests.support.compare import assert_rows
from tests.support.event_log import event_log

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"


def make_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def brute_force(rows: list[tuple]) -> list[tuple]:
    def normalize(vector: list | None) -> np.ndarray | None:
        values = np.array(vector or [0], np.float32).astype(np.float64)
        return (
            values / np.linalg.norm(values)
            if np.isfinite(values).all() and values.any()
            else None
        )

    normalized = [
        None if label is None else normalize(vector) for _, vector, label in rows
    ]
    valid_indices = [
        index for index, vector in enumerate(normalized) if vector is not None
    ]
    edges = [
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if rows[a][2] == rows[b][2]
        and len(normalized[a]) == len(normalized[b])
        and normalized[a] @ normalized[b] >= 0.93
    ]
    return [
        (*row, row[0] == row[2])
        for row in compute_components([row[0] for row in rows], edges)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(2)
    center = rng.normal(size=64)
    high_dim_vector = rng.normal(size=700)
    chain = [rng.normal(size=64)]
    for _ in range(15):
        chain.append(make_vector_at_cosine(rng, chain[-1], 0.931))
    labelled = [
        *(
            (make_vector_at_cosine(rng, center, cosine) * rng.uniform(0.1, 9), 1)
            for cosine in rng.uniform(0.9, 1, 150)
        ),
        *((vector, 2) for vector in [*chain, center, *rng.normal(size=(100, 64))]),
        *(
            (make_vector_at_cosine(rng, high_dim_vector, cosine), 1)
            for cosine in (1, 0.930001, 0.929999)
        ),
        *[
            (center, None),
            (np.zeros(64), 1),
            (np.full(3, 3e38), 1),
            (np.full(3, 1e-44), 1),
        ]
        * 2,
    ]
    edge_cases = [
        None,
        [],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [2.0],
        [-2.0],
    ] * 2
    vectors = [(vector.tolist(), label) for vector, label in labelled] + [
        (vector, 1) for vector in edge_cases
    ]
    duplicate_id_rows = [
        (None, center.tolist(), 1),
        (None, [1.0, 2.0], 7),
        (-5, [1.0, 1.0], 8),
        (-5, [1.0, 1.0], 8),
    ]
    return [(vec_id, *row) for vec_id, row in enumerate(vectors)] + duplicate_id_rows


@pytest.mark.parametrize("block_items, band_bits", [(512, 4), (32, 10)])
def test_links_and_components_match_brute_force(
    spark, rows, monkeypatch, block_items, band_bits
):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", block_items)
    monkeypatch.setattr(embedding_dedup, "MIN_BAND_BITS", band_bits)
    linked = link_embeddings(
        with_clashing_columns(create_df(spark, SCHEMA, rows), "kept", "n_links")
    )
    assert_rows(
        linked.select("vec_id", "n_links", "component_id", "kept"), brute_force(rows)
    )
    assert_clashing_columns_preserved(linked)


def test_does_not_broadcast_tables_based_on_file_size(
    spark, rows, monkeypatch, tmp_path
):
    monkeypatch.setattr(skew, "BROADCAST_MAX_BYTES", -1)
    with event_log(spark, tmp_path / "log") as log:
        linked = link_embeddings(create_df(spark, SCHEMA, rows))
        assert_rows(
            linked.select("vec_id", "n_links", "component_id", "kept"),
            brute_force(rows),
        )
    broadcast_joins = [
        node["simpleString"]
        for node in log.plan_nodes()
        if node["nodeName"] == "BroadcastHashJoin"
    ]
    # Only the prefilter's pages are broadcast, since their size is fixed.
    assert {join.partition("#")[0] for join in broadcast_joins} == {
        "BroadcastHashJoin [_page"
    }


def test_empty_table_has_no_components(spark):
    assert_rows(link_embeddings(create_df(spark, SCHEMA, [])), [])


def test_cosine_estimates_are_unbiased_and_within_error_bound():
    rng = np.random.default_rng(3)
    pair = np.array([np.eye(48)[0], make_vector_at_cosine(rng, np.eye(48)[0], 0.93)])
    results = []
    for matcher in (CosineMatcher(seed=seed) for seed in range(400)):
        records = matcher.encode(pair)
        results.append(
            [value.item() for value in matcher.estimate(records[:1], records[1:])]
        )
    cosines, margins = np.array(results).T
    assert cosines.mean() == pytest.approx(0.93, abs=0.006)
    assert (cosines + margins >= 0.93).all()


def test_upper_bound_prunes_nearly_all_unrelated_pairs():
    matcher = CosineMatcher()
    records = matcher.encode(np.random.default_rng(4).normal(size=(1000, 64)))
    assert (
        sum(matcher.estimate(records[:500], records[500:])) >= matcher.threshold
    ).mean() < 1e-4

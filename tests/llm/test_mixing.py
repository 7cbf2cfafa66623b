from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from clerkwork.llm.mixing import MixConfig, mix_sources, plan_mix, solve_exponent
from clerkwork.operators import skew
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_df,
    get_executed_plan,
    prose,
    with_clashing_columns,
)
from tests.support.compare import assert_rows

SCHEMA = "doc_id BIGINT, text STRING, source STRING"
SIZES = np.array([1000, 5000, 90_000])
SOURCES = np.array([5, 1, 1])


def weights(exponent: float) -> np.ndarray:
    powers = np.repeat(SIZES, SOURCES) ** exponent
    return powers / powers.sum()


def test_exponent_meets_target_entropy():
    mix_weights = weights(
        solve_exponent(SIZES, SOURCES, 100_000, MixConfig(entropy=0.8, max_epochs=100))
    )
    assert -(mix_weights * np.log(mix_weights)).sum() == pytest.approx(
        0.8 * math.log(7)
    )


def test_max_epochs_takes_precedence_over_target_entropy():
    mix_weights = weights(
        solve_exponent(SIZES, SOURCES, 100_000, MixConfig(entropy=1, max_epochs=3))
    )
    assert 100_000 * mix_weights[0] / SIZES[0] == pytest.approx(3)


def test_keeps_proportions_that_meet_target_entropy_and_rejects_infeasible_budget():
    assert solve_exponent(SIZES, SOURCES, 100_000, MixConfig(entropy=0.1)) == 1
    with pytest.raises(ValueError, match="epochs"):
        solve_exponent(SIZES, SOURCES, 500_000, MixConfig())


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(5)
    sources = ["hot"] * 3000 + ["mid"] * 600 + [None] * 300 + [""] * 200
    return [
        (doc_id, prose(rng, rng.randint(1, 40)), source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def plan(spark, rows):
    return plan_mix(create_df(spark, SCHEMA, rows))


@pytest.fixture(scope="module")
def drawn(spark, rows, plan) -> list:
    return mix_sources(create_df(spark, SCHEMA, rows), plan=plan).collect()


def count_tokens_by_source(sampled_rows: list) -> Counter:
    return Counter(row.source for row in sampled_rows for _ in row.text.split())


def test_each_source_fills_its_quota_to_within_one_document(rows, plan, drawn):
    quotas = {row.source: row.quota for row in plan.collect()}
    token_counts = count_tokens_by_source(drawn)
    assert sum(quotas.values()) == pytest.approx(
        sum(len(text.split()) for _, text, _ in rows), abs=2
    )
    assert len(quotas) == 4 and all(
        0 <= quota - token_counts[source] < 40 for source, quota in quotas.items()
    )


def test_documents_repeat_only_after_source_is_exhausted(rows, drawn):
    sample_counts = Counter(row.doc_id for row in drawn)
    by_source = {
        source: {sample_counts[row[0]] for row in rows if row[2] == source}
        for source in ("hot", "mid", None, "")
    }
    assert by_source["hot"] == {0, 1} and max(by_source[""]) == 4
    assert all(max(counts) - min(counts) <= 1 for counts in by_source.values())
    assert len({(row.doc_id, row.epoch) for row in drawn}) == len(drawn)


def test_sources_are_interleaved_by_weight_and_reordered_each_epoch(plan, drawn):
    prefix_tokens = count_tokens_by_source([row for row in drawn if row.position < 0.3])
    assert all(
        prefix_tokens[row.source] / prefix_tokens.total()
        == pytest.approx(row.weight, abs=0.04)
        for row in plan.collect()
    )
    assert all(0 <= row.position <= 1 for row in drawn)
    small_source_rows = sorted(
        (row for row in drawn if row.source == ""), key=lambda row: row.position
    )
    first_epoch, second_epoch = (
        [row.doc_id for row in small_source_rows if row.epoch == epoch]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def test_documents_are_sampled_without_a_shuffle(spark, rows, plan):
    assert "hashpartitioning" not in get_executed_plan(
        mix_sources(create_df(spark, SCHEMA, rows), plan=plan)
    )


@pytest.mark.usefixtures("small_keys_are_hot")
def test_mix_is_independent_of_partitioning_salting_and_extra_columns(
    spark, rows, drawn, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_MAX_BYTES", 0)
    result = mix_sources(
        with_clashing_columns(
            create_df(spark, SCHEMA, rows[::-1]).repartition(5), "epoch", "position"
        )
    )
    assert_rows(result.select(*drawn[0].asDict()), drawn)
    assert_clashing_columns_preserved(result)


def test_edge_case_rows_are_sampled_normally(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "c", "s"),
        (2, None, "s"),
        (3, "", "s"),
        (4, "w " * 199_995, "s"),
    ]
    sampled = mix_sources(
        create_df(spark, SCHEMA, [*rows, (5, " ", "no tokens")]),
        MixConfig(budget=400_000),
    )
    assert_rows(sampled.select("doc_id", "text", "source"), rows * 2)


def test_last_block_is_truncated_to_fit_budget(spark):
    docs = spark.range(1_000_000).selectExpr(
        "id AS doc_id", "'' AS text", "'s' AS source", "1 AS n"
    )
    assert mix_sources(docs, MixConfig(budget=123_457, tokens="n")).count() == 123_457


def test_empty_input_returns_no_rows(spark):
    assert_rows(mix_sources(create_df(spark, SCHEMA, [])), [])

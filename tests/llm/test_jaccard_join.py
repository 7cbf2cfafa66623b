from __future__ import annotations

import math
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from clerkwork.llm import linking
from clerkwork.llm.jaccard_join import (
    ShingleMatcher,
    drop_near_duplicates,
    jaccard_join,
)
from clerkwork.llm.queries import near_duplicate_classes
from clerkwork.operators import skew
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    compute_components,
    documents,
    edited,
    create_df,
    prose,
    with_clashing_columns,
)
from tests.support.compare import assert_rows
from tests.support.event_log import event_log
from tests.support.tables import read_rows

SCHEMA = "doc_id BIGINT, text STRING"


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in rows]

    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and 5 * overlap >= 4 * (len(a) + len(b) - overlap)

    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    return compute_components([doc_id for doc_id, _ in rows], edges)


def make_numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(count))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    base_text = prose(rng, 150)
    passage = prose(rng, 60)
    long_text = prose(rng, 60_000)
    chain = [prose(rng, 100)]
    for _ in range(12):
        chain.append(edited(rng, chain[-1], 2))
    texts = [
        *(edited(rng, base_text, rng.randint(0, 4)) for _ in range(90)),
        *(f"{passage} {prose(rng, rng.randint(3, 30))}" for _ in range(30)),
        *chain,
        *(
            long_text,
            edited(rng, long_text, 50),
            long_text[: len(long_text) // 2] + prose(rng, 30_000),
        ),
        *(
            make_numbered_words("at", 84),
            make_numbered_words("at", 104),
            make_numbered_words("below", 83),
            make_numbered_words("below", 104),
        ),
        *(
            None,
            None,
            "",
            "",
            " \n",
            "two words",
            "Two\u00a0 WORDS\n",
            "words two",
            "😀",
            "a a a a a",
            "a " * 99,
        ),
    ]
    edge_cases = [
        (None, base_text),
        (None, "no id"),
        (None, "no id"),
        (3, "another text of id 3"),
        (-1, "twice"),
        (-1, "twice"),
    ]
    return [*enumerate(texts), *edge_cases]


def test_link_counts_and_clusters_match_brute_force(spark, rows):
    joined = jaccard_join(
        with_clashing_columns(create_df(spark, SCHEMA, rows), "class_id", "n_links")
    )
    assert_rows(joined.select("doc_id", "n_links", "class_id"), brute_force(rows))
    assert_clashing_columns_preserved(joined)


@pytest.mark.usefixtures("small_keys_are_hot")
def test_bucket_splitting_and_salted_joins_preserve_results(spark, rows, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 8)
    monkeypatch.setattr(skew, "BROADCAST_MAX_BYTES", 0)
    joined = jaccard_join(
        with_clashing_columns(create_df(spark, SCHEMA, rows).repartition(3))
    )
    assert_rows(joined.select("doc_id", "n_links", "class_id"), brute_force(rows))


def test_clusters_stay_connected_when_large_buckets_skip_inner_tiles(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 4)
    rng = Random(24)
    passage = make_numbered_words("shared", 300)
    tails = [prose(rng, 60) for _ in range(60)]
    rows = rows + list(
        enumerate(
            (f"{passage} {tail}{suffix}" for tail in tails for suffix in ("", " twin")),
            start=1000,
        )
    )
    expected = {(class_id,) for _, _, class_id in brute_force(rows)}
    deduplicated = drop_near_duplicates(create_df(spark, SCHEMA, rows))
    assert_rows(deduplicated.select("doc_id").distinct(), expected)


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_MAX_BYTES, 0])
def test_deduplication_keeps_one_row_per_cluster(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "BROADCAST_MAX_BYTES", broadcast_bytes)
    text = make_numbered_words("w", 100)
    expected = [
        (2, text + " more"),
        (5, "twice"),
        (None, "no id"),
        (7, None),
        (7, None),
        (8, ""),
        (9, "alone"),
    ]
    duplicates = [
        (3, text),
        (None, text),
        (4, text + " more"),
        (5, "twice"),
        (None, "no id"),
        (9, text),
    ]
    docs = with_clashing_columns(create_df(spark, SCHEMA, duplicates + expected))
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_rows(result.select("doc_id", "text"), expected)


def test_deduplication_keeps_one_row_when_min_id_ties_across_partitions(spark):
    rows = [(4, "tied")] * 9 + [
        (6, "tied"),
        (None, "tied"),
        (1, "led"),
        (2, "led"),
        (2, "led"),
    ]
    assert_rows(
        drop_near_duplicates(create_df(spark, SCHEMA, rows).repartition(5)),
        [(4, "tied"), (1, "led")],
    )


def test_deduplication_scans_input_three_times(spark, tmp_path):
    text = make_numbered_words("w", 100)
    num_empty = 20_000
    documents(spark, [*[""] * num_empty, text, text, text + " more"]).write.parquet(
        f"{tmp_path}/docs"
    )
    with event_log(spark, tmp_path / "log") as log:
        deduplicated = (
            drop_near_duplicates(spark.read.parquet(f"{tmp_path}/docs"))
            .select("doc_id")
            .collect()
        )
    assert sorted(row.doc_id for row in deduplicated) == list(range(num_empty + 1))
    assert log.total("Input Metrics", "Records Read") // num_empty == 3


def test_empty_input_returns_no_rows(spark):
    assert_rows(jaccard_join(documents(spark, [])), [])


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert_rows(
        near_duplicate_classes(spark, sample_dir).select(
            "doc_id", "n_links", "class_id"
        ),
        brute_force(rows),
    )


@pytest.mark.parametrize("compared", [20, 60, 200])
def test_prunes_when_posterior_falls_below_tolerance(compared):
    matcher = ShingleMatcher()
    grid = np.linspace(0, 1, 200_001)

    def posterior(matches: int) -> float:
        density = grid**matches * (1 - grid) ** (compared - matches)
        return density[grid >= matcher.threshold].sum() / density.sum()

    min_matches = matcher.least_matches(compared)
    assert posterior(min_matches - 1) < matcher.tolerance <= posterior(min_matches)


def test_false_negative_rate_at_threshold_is_below_one_in_a_million():
    matcher = ShingleMatcher()
    lsh_miss_prob = (1 - 0.8**matcher.hashes_per_band) ** matcher.bands
    prune_prob = sum(
        math.comb(n, m) * 0.8**m * 0.2 ** (n - m)
        for n in range(20, 201, 20)
        for m in range(matcher.least_matches(n))
    )
    assert lsh_miss_prob + prune_prob < 1e-6


def test_minhash_matches_have_binomial_mean_and_variance():
    texts = pa.array(
        [
            make_numbered_words(f"p{pair}w", count)
            for pair in range(2000)
            for count in (84, 104)
        ]
    )
    signatures = np.array(
        [
            np.frombuffer(packed, "<u2")
            for packed in ShingleMatcher().signatures(texts).to_pylist()
        ]
    )
    matches = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(200 * 0.8, abs=0.5)
    assert matches.var() == pytest.approx(200 * 0.8 * 0.2, rel=0.15)


def test_screen_prunes_dissimilar_pairs_using_only_signatures():
    matcher = ShingleMatcher()
    signatures = matcher.signatures(
        pa.array(
            [
                make_numbered_words("w", 104),
                make_numbered_words("w", 100),
                make_numbered_words("w", 44),
            ]
        )
    )
    batch = pa.record_batch(
        {
            **dict.fromkeys(["band", "bucket", "low", "high", "block"], [0] * 3),
            "sketch": signatures,
        }
    )
    assert list(zip(*matcher.screen(linking.Tiles(batch)))) == [(0, 1)]

"""All URLs in these tests are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from clerkwork.llm.boosted_trees import fit_trees, probability_sql
from clerkwork.llm.url_filter import (
    UrlModel,
    UrlRule,
    character_entropy,
    filter_urls,
    lexical_features,
    train_url_model,
    url_host,
    url_path,
)
from clerkwork.operators import skew
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    assert_no_python_udfs,
    create_df,
    with_clashing_columns,
    words,
)
from tests.support.compare import assert_rows

LABELLED_URL_SCHEMA = "url STRING, blocked BOOLEAN"


def make_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs. Blocked URLs have a random host, many parameters, or only a bad domain suffix."""
    rng = Random(seed)

    def sample_url() -> tuple[str, bool]:
        name, page = words(rng, 2)
        choices = [
            (f"https://{name}.good.test/{page}", False),
            (f"https://{name}.example/{page}/{rng.randrange(999)}?page=2", False),
            (f"https://{name}.evil.test/{page}", True),
            (f"http://{rng.getrandbits(64):x}-{name}.example/{page}", True),
            (
                f"https://{name}.example/{page}?a=1&b=2&c={rng.getrandbits(40)}&d=4",
                True,
            ),
        ]
        return rng.choice(choices)

    return [sample_url() for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark) -> UrlModel:
    rows = [
        *make_labelled_urls(19, 3000),
        (None, True),
        ("x", None),
        ("both", True),
        ("both", False),
        ("", False),
    ]
    return train_url_model(
        with_clashing_columns(
            create_df(spark, LABELLED_URL_SCHEMA, rows), "labels", "suffix"
        ),
        max_examples=1000,
    )


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize("broadcast_bytes", [0, skew.BROADCAST_MAX_BYTES])
def test_classifies_unseen_urls_accurately_without_python_udfs(
    spark, model, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_MAX_BYTES", broadcast_bytes)
    unseen = set(make_labelled_urls(20, 1000)) - set(make_labelled_urls(19, 3000))
    classified = filter_urls(create_df(spark, LABELLED_URL_SCHEMA, unseen), model)
    assert_no_python_udfs(classified)
    is_correct = [
        row.blocked == (row.verdict == "block") for row in classified.collect()
    ]
    assert len(is_correct) == len(unseen) and np.mean(is_correct) > 0.99


def test_longest_matching_rule_takes_precedence_and_every_url_is_classified(
    spark, model
):
    rules = [
        UrlRule("block", "test", "/"),
        UrlRule("allow", "evil.test", "/a"),
        UrlRule("block", "test", "/a/long/"),
    ]
    cases = [
        ("https://X.Evil.TEST/ab?c#d", "x.evil.test", "/ab", "evil.test/a"),
        ("https://evil.test/a/long/", "evil.test", "/a/long/", "test/a/long/"),
        ("https://notevil.test/a", "notevil.test", "/a", "test/"),
        ("https://evil.test/A\n", "evil.test", "/A\n", "test/"),
        ("https://good.test", "good.test", "", None),
        ("https://good.test:80/", "good.test:80", "/", None),
        ("a://É.example?u=b://test/", "É.example", "", None),
        ("https://a.example/" + "é" * 200_000, "a.example", "/" + "é" * 200_000, None),
        *[("good.test/", "", "", None), ("", "", "", None), (None, "", "", None)] * 2,
    ]
    pages = with_clashing_columns(
        create_df(spark, "url STRING", cases), "host", "rule", "verdict", "length"
    )
    classified = filter_urls(pages, model, rules)
    assert_rows(classified.select("url", "host", "path", "rule"), cases)
    verdicts = {rule.name: rule.verdict for rule in rules}
    for row in classified.collect():
        assert row.verdict == verdicts.get(
            row.rule, "block" if row.block_score > 0.5 else "allow"
        )
    assert_clashing_columns_preserved(classified)


def test_model_trained_on_empty_input_allows_all_urls(spark):
    model = train_url_model(create_df(spark, LABELLED_URL_SCHEMA, []))
    assert_rows(
        filter_urls(
            create_df(spark, "url STRING", [("https://a.test/",)]), model
        ).select("verdict"),
        [("allow",)],
    )
    assert_rows(filter_urls(create_df(spark, "url STRING", []), model), [])


def test_lexical_features(spark):
    url = lit("http://a-1.b.test/x//y2?p=1&q#r&s")
    features = lexical_features(url, url_host(url), url_path(url)) | {
        "bits": character_entropy(lit("aab😀"))
    }
    actual = spark.range(1).withColumns(features).first().asDict()
    expected = {
        "length": 33,
        "host_depth": 2,
        "path_depth": 2,
        "digit_ratio": 3 / 33,
        "parameters": 2,
        "bits": 1.5,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_trees_compiled_to_sql_capture_feature_interaction(spark):
    points = np.random.default_rng(21).uniform(-1, 1, (3000, 2))
    in_circle = (points**2).sum(axis=1) < 0.5
    trees = fit_trees(points[:2000], in_circle[:2000].astype(float))
    scores = create_df(spark, "x DOUBLE, y DOUBLE", points[2000:].tolist()).selectExpr(
        probability_sql(trees, "xy")
    )
    assert ((np.ravel(scores.collect()) > 0.5) == in_circle[2000:]).mean() > 0.96

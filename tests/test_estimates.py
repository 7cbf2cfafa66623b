"""Test sketch error bounds and the risk model's performance on held-out edits."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql.functions import col, hll_sketch_estimate

from clerkwork.functions.statistics import (
    QUANTILES,
    distinct_sketch,
    quantile_estimates,
)
from clerkwork.operators.orders.risk import RiskModel, build_risk_examples
from clerkwork.queries import ingest, ingest_sql, orders, orders_sql
from clerkwork.sources.catalog import scan_table
from tests.support.compare import assert_rows, run_sql

EXAMPLES_SQL = f"""
SELECT statement_id, order_number, n.updated_by, n.changed_at < TIMESTAMP '{orders.TRAINING_END}' AS training,
       coalesce(({orders_sql.STAGE_REGRESSED}) OR ({orders_sql.CHARGES_CHANGED}), false)::INT AS label
FROM {orders_sql.UPDATES} WHERE {orders_sql.WAS_FINISHED}
"""


def fetch_grouped_values(data_dir: str, sql: str) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in run_sql(data_dir, sql)[1]:
        groups[key].append(value)
    return groups


def assert_quantiles(row, values: list) -> None:
    for name, probability in QUANTILES.items():
        assert row[name] in values
        assert sum(value < row[name] for value in values) <= (probability + 0.01) * len(
            values
        )
        assert sum(value <= row[name] for value in values) >= (
            probability - 0.01
        ) * len(values)


def test_charge_quantiles(result_of, data_dir):
    changes_sql = f"SELECT date_trunc('month', changed_at)::DATE, difference FROM ({orders_sql.ORDER_CHARGE_CHANGES})"
    changes_by_month = fetch_grouped_values(data_dir, changes_sql)
    rows = result_of(orders.charge_change_quantiles).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (month, len(values)) for month, values in changes_by_month.items()
    )
    for row in rows:
        assert_quantiles(row, changes_by_month[row.month_start])


def test_delay_quantiles(result_of, data_dir):
    delays_sql = "SELECT split_part(file_name, '_', 1), published_at::DATE - file_date FROM offered WHERE file_date NOTNULL"
    delays_by_source = fetch_grouped_values(
        data_dir, f"WITH {ingest_sql.SOURCE_FILES_CTE} {delays_sql}"
    )
    rows = result_of(ingest.ingest_delay_quantiles).collect()
    counts = [
        (source, len(delays), sum(delay > 60 for delay in delays))
        for source, delays in delays_by_source.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(counts)
    for row in rows:
        assert_quantiles(row, delays_by_source[row.source])


def test_distinct_counts(result_of, data_dir):
    exact_counts_sql = """
        SELECT coalesce(month, 'all'), count(*), count(DISTINCT order_number), count(DISTINCT bt_id)
        FROM (SELECT *, strftime(changed_at, '%Y-%m') AS month FROM order_images WHERE image = 'inserted')
        GROUP BY ROLLUP (month) ORDER BY 1
    """
    estimated_rows = sorted(result_of(orders.updated_accounts_estimate).collect())
    for row, exact_row in zip(
        estimated_rows, run_sql(data_dir, exact_counts_sql)[1], strict=True
    ):
        assert row[:2] == exact_row[:2]
        for estimate, count in zip(row[2:], exact_row[2:]):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


def test_sketches_are_accurate_at_high_cardinality(spark):
    estimates_df = spark.range(1_000_000).agg(
        quantile_estimates("id"), hll_sketch_estimate(distinct_sketch("id"))
    )
    quantiles, distinct_count = estimates_df.first()
    assert list(quantiles) == pytest.approx([500_000, 900_000, 990_000], abs=200)
    assert distinct_count == pytest.approx(1_000_000, rel=0.03)


def test_held_out_edits_have_labels_and_valid_probabilities(result_of, data_dir):
    scored_df = result_of(orders.order_audit_risk_model)
    holdout_sql = f"SELECT statement_id, order_number, label, true FROM ({EXAMPLES_SQL}) WHERE NOT training"
    assert_rows(
        scored_df.withColumn("score", col("score").between(0, 1)),
        run_sql(data_dir, holdout_sql)[1],
    )


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (labels == 0).sum()
    )


def test_model_outperforms_editor_rate_baseline_on_held_out_edits(spark, sample_dir):
    columns, rows = run_sql(sample_dir, EXAMPLES_SQL)
    examples_pdf = pd.DataFrame(rows, columns=columns)
    train_pdf = examples_pdf[examples_pdf.training]
    holdout_pdf = examples_pdf[~examples_pdf.training]
    baseline = holdout_pdf.updated_by.map(
        train_pdf.groupby("updated_by").label.mean()
    ).fillna(train_pdf.label.mean())
    scored_pdf = orders.order_audit_risk_model(spark, sample_dir).toPandas()
    assert compute_roc_auc(scored_pdf.label, scored_pdf.score) > compute_roc_auc(
        holdout_pdf.label, baseline
    )


def test_scores_are_independent_of_partitioning_and_inference_labels(
    spark, awkward_dir
):
    examples_df = build_risk_examples(scan_table(spark, awkward_dir, "order_images"))
    scores_df = RiskModel.fit(examples_df).score(examples_df).drop("label")
    repartitioned_scores_df = RiskModel.fit(examples_df.repartition(7)).score(
        examples_df.drop("label").repartition(3)
    )
    assert_rows(repartitioned_scores_df, scores_df.collect())

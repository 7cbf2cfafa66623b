"""Naive Bayes model that predicts which edits to finished orders trigger an audit rule.

The model is fitted from counts alone, so training takes one pass over the examples and the scores
do not depend on row order or partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, log, zeroifnull

from clerkwork.functions.text import normalize_code
from clerkwork.operators.orders.audit import RULE_COLUMNS, STANDARD_RULES, AuditRules
from clerkwork.operators.orders.pairing import UPDATE_KEY, is_new_image, pair_images
from clerkwork.operators.skew import dimension_join
from clerkwork.runtime.scratch import materialize

# Features available before an edit is saved: the editor and the pre-update values of these order columns.
ORDER_FEATURES = ["stage", "order_type_code", "source_system", "hold_flag"]
FEATURES = ["editor", *ORDER_FEATURES]
# Smooth each level with this many pseudo-examples at the base rate, so rare levels cannot dominate a score.
PRIOR_EXAMPLES = 20


def build_risk_examples(
    images: DataFrame, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Return one example per edit to a finished order: timestamp, ``FEATURES`` and ``label`` (1 if a rule fired)."""
    columns = sorted({*RULE_COLUMNS, *ORDER_FEATURES, "changed_at", "updated_by"})
    rule_fired = (rules.stage_regressed() | rules.charges_changed()).eqNullSafe(True)
    return pair_images(
        images.filter(is_new_image() | rules.is_finished("stage")), columns
    ).select(
        *UPDATE_KEY,
        "new.changed_at",
        rule_fired.cast("int").alias("label"),
        col("new.updated_by").alias("editor"),
        *(
            normalize_code(col("old")[name].cast("string")).alias(name)
            for name in ORDER_FEATURES
        ),
    )


@dataclass(frozen=True)
class RiskModel:
    """Fitted model: the base log odds of a finding and an additive ``weight`` per ``feature`` and ``level``."""

    base_log_odds: float
    weights: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> RiskModel:
        counts = materialize(
            examples.unpivot("label", FEATURES, "feature", "level")
            .groupBy("feature", "level")
            .agg(count("*").alias("examples"), F.sum("label").alias("findings"))
        )
        first_feature_counts = counts.filter(col("feature") == FEATURES[0])
        num_examples, num_findings = first_feature_counts.agg(
            F.sum("examples"), F.sum("findings")
        ).first()
        base_rate = ((num_findings or 0) + 1) / ((num_examples or 0) + 2)
        base_log_odds = math.log(base_rate / (1 - base_rate))

        smoothed_rate = (col("findings") + PRIOR_EXAMPLES * base_rate) / (
            col("examples") + PRIOR_EXAMPLES
        )
        # Use decimals because, unlike doubles, their sum does not depend on row order.
        weight = (log(smoothed_rate / (1 - smoothed_rate)) - base_log_odds).cast(
            "decimal(12,9)"
        )
        return cls(
            base_log_odds, counts.select("feature", "level", weight.alias("weight"))
        )

    def score(self, examples: DataFrame) -> DataFrame:
        """Replace the features with ``score``, the probability of a finding. Null and unseen levels get weight 0."""
        id_columns = examples.drop(*FEATURES).columns
        levels = examples.unpivot(id_columns, FEATURES, "feature", "level")
        log_odds = self.base_log_odds + zeroifnull(F.sum("weight")).cast("double")
        weighted = dimension_join(levels, self.weights, ["feature", "level"], "left")
        return weighted.groupBy(*id_columns).agg(
            (1 / (1 + exp(-log_odds))).alias("score")
        )

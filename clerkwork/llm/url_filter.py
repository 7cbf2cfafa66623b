"""Filter URLs with allow/block rules, falling back to boosted trees on URL features when no rule matches.

Features, rules and trees are all Spark expressions. Only tree fitting, on a bounded sample, runs outside Spark.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    length,
    lit,
    log10,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from clerkwork.llm.boosted_trees import BoostingConfig, Tree, fit_trees, probability_sql
from clerkwork.llm.expressions import let
from clerkwork.llm.sampling import sample_training_rows
from clerkwork.llm.texts import whole_text
from clerkwork.operators import skew
from clerkwork.operators.frames import unique_column_name
from clerkwork.runtime.scratch import materialize

# Suffix statistics are computed for the last one and the last two DNS labels of each host.
SUFFIX_LABELS = (1, 2)
FOLDS = 4
# Smoothing strength: the number of labelled URLs at which a suffix's block rate and the global rate have equal weight.
PRIOR_URLS = 20


@dataclass(frozen=True)
class UrlRule:
    """A rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def __post_init__(self):
        if (
            self.verdict not in ("allow", "block")
            or not self.host
            or set(self.host) & set(string.ascii_uppercase)
        ):
            raise ValueError(
                "A rule needs the verdict allow or block, and a host in lower case"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A trained URL classifier: trees, labelled and blocked URL counts per suffix and fold, and the global block rate."""

    trees: list[Tree]
    suffixes: DataFrame
    block_rate: float


def url_host(url: Column) -> Column:
    """Extract the host with ASCII letters lowercased, or an empty string if the URL has no ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end of the URL.
    """
    return translate(
        regexp_extract(url, "://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    """Extract the path: everything after the host up to ``?``, ``#`` or the end of the URL."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches.

    Ties go to the rule with the longer host, then to the blocking rule.
    """
    candidates = [lit(None).cast("struct<name: string, verdict: string>")]
    for rule in sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict),
        reverse=True,
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        candidates.append(
            when(
                is_match,
                struct(
                    lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
                ),
            )
        )
    return coalesce(*candidates)


def _count_char(text: Column, char: Column | str) -> Column:
    return length(text) - length(replace(text, lit(char)))


def _share(text: Column, chars: str) -> Column:
    return (length(text) - length(translate(text, chars, ""))) / greatest(
        length(text), lit(1)
    )


def character_entropy(text: Column) -> Column:
    """Compute the Shannon entropy in bits per character, or 0 for an empty string."""

    def compute_entropy(value: Column) -> Column:
        chars = array_remove(array_distinct(split(value, "")), "")
        probabilities = transform(
            chars, lambda char: _count_char(value, char) / length(value)
        )
        return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))

    return let(text, compute_entropy)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    query = regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1)
    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "host_depth": _count_char(host, "."),
        "path_depth": regexp_count(path, lit("[^/]+")),
        "host_hyphens": _count_char(host, "-"),
        "digit_ratio": _share(url, string.digits),
        "host_digit_ratio": _share(host, string.digits),
        "host_vowel_ratio": _share(host, "aeiou"),
        "entropy": character_entropy(url),
        "host_entropy": character_entropy(host),
        "parameters": regexp_count(query, lit("[^&]+")),
        "query_length": length(query),
    }


def _with_features(
    df: DataFrame,
    url: Column,
    suffix_stats: DataFrame,
    block_rate: float,
    features_col: str,
    own_fold: Column | None = None,
) -> DataFrame:
    """Add ``host``, ``path`` and a struct of all features. Suffix statistics exclude ``own_fold``, if given."""

    def sum_folds(fold_counts: Column) -> Column:
        return sum(fold_counts[fold] for fold in range(FOLDS)) - (
            0 if own_fold is None else fold_counts[own_fold]
        )

    df = df.withColumns(
        {features_col: url, "host": url_host(url), "path": url_path(url)}
    )
    features = lexical_features(col(features_col), col("host"), col("path"))
    temp_cols = []
    for num_labels in SUFFIX_LABELS:
        join_key, counts_col = unique_column_name(
            f"_suffix_{num_labels}", df
        ), unique_column_name(f"_counts_{num_labels}", df)
        lookup = suffix_stats.filter(col("labels") == num_labels).select(
            "suffix", struct("urls", "blocked")
        )
        keyed = df.withColumn(join_key, substring_index("host", ".", -num_labels))
        df = skew.dimension_join(
            keyed, lookup.toDF(join_key, counts_col), [join_key], "left"
        )
        num_urls, num_blocked = (
            coalesce(sum_folds(col(counts_col)[field]), lit(0))
            for field in ("urls", "blocked")
        )
        features[f"suffix_{num_labels}_magnitude"] = floor(log10(num_urls + 1))
        features[f"suffix_{num_labels}_block_rate"] = (
            num_blocked + PRIOR_URLS * block_rate
        ) / (num_urls + PRIOR_URLS)
        temp_cols += [join_key, counts_col]
    feature_struct = struct(
        *(value.cast("double").alias(feature) for feature, value in features.items())
    )
    return df.withColumn(features_col, feature_struct).drop(*temp_cols)


def train_url_model(
    labelled: DataFrame,
    max_examples: int = 20_000,
    config: BoostingConfig = BoostingConfig(),
) -> UrlModel:
    """Train a URL classifier on rows with a ``url`` and a boolean ``blocked`` label.

    Suffix statistics use all labelled URLs. The trees are fitted on at most ``max_examples`` of them, using
    out-of-fold statistics for each example to prevent target leakage.

    Rows with a null in either column are dropped and the rest are deduplicated. A URL with both labels counts once
    per label. A model trained on no examples blocks nothing.
    """
    deduped = labelled.select("url", col("blocked").cast("boolean")).dropna().distinct()
    fold = pmod(xxhash64("url"), lit(FOLDS)).cast("int")
    by_suffix = deduped.withColumn("labels", explode(lit(list(SUFFIX_LABELS)))).groupBy(
        "labels",
        call_function(
            "substring_index", url_host(deduped.url), lit("."), -col("labels")
        ).alias("suffix"),
    )
    suffix_stats = materialize(
        by_suffix.agg(
            array(*(count_if(fold == fold_id) for fold_id in range(FOLDS))).alias(
                "urls"
            ),
            array(
                *(
                    count_if((fold == fold_id) & deduped.blocked)
                    for fold_id in range(FOLDS)
                )
            ).alias("blocked"),
        )
    )
    num_urls, num_blocked = deduped.agg(count("*"), count_if("blocked")).first()
    block_rate = num_blocked / max(num_urls, 1)
    sample = sample_training_rows(deduped, num_urls, max_examples).repartition(
        deduped.sparkSession.sparkContext.defaultParallelism
    )
    examples = _with_features(
        sample, whole_text("url"), suffix_stats, block_rate, "features", own_fold=fold
    )
    rows = np.array(
        sorted(examples.select("blocked", "features.*").collect()), np.float64
    )
    return UrlModel(
        fit_trees(rows[:, 1:], rows[:, 0], config) if num_urls else [],
        suffix_stats,
        block_rate,
    )


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (see ``longest_matching_rule``), the model's ``block_score`` and ``verdict``.

    The matching rule sets the verdict to ``allow`` or ``block``. If no rule matches, URLs scoring above
    ``threshold`` are blocked. A null URL is treated as empty; like a URL without ``://``, it has an empty host and
    path and matches no rule. Each row is evaluated independently.
    """
    features_col = unique_column_name("_features", pages)
    featurized = _with_features(
        pages, whole_text(url_col), model.suffixes, model.block_rate, features_col
    )
    feature_fields = [
        f"{features_col}.{feature}"
        for feature in featurized.schema[features_col].dataType.names
    ]
    rule = longest_matching_rule(col("host"), col("path"), rules)
    model_verdict = when(col("block_score") > threshold, "block").otherwise("allow")
    return (
        featurized.withColumn(
            "block_score", expr(probability_sql(model.trees, feature_fields))
        )
        .withColumns(
            {"rule": rule["name"], "verdict": coalesce(rule["verdict"], model_verdict)}
        )
        .drop(features_col)
    )

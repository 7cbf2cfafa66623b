"""Pipeline that turns raw documents into a mixed and tokenized training corpus.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of the input tables. All but
the last return the columns of ``documents`` and drop any others. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from clerkwork.llm.bpe import encode_documents
from clerkwork.llm.jaccard_join import drop_near_duplicates
from clerkwork.llm.mixing import mix_sources
from clerkwork.llm.pii import redact_pii
from clerkwork.llm.quality import filter_by_quality
from clerkwork.llm.queries import load_default_codec, quality_model
from clerkwork.llm.tables import (
    DOCUMENT_COLUMNS,
    read_corpus_table,
    repartition_small_scan,
)
from clerkwork.llm.texts import whole_text
from clerkwork.runtime.scratch import keep_only_result, materialize


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return repartition_small_scan(docs.select(*DOCUMENT_COLUMNS))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null and empty texts, and those rejected by a classifier trained on the labelled documents in ``sf_dir``.

    Each row is classified by its text alone. If no document is labelled as bad, all non-empty texts are kept.
    """
    return filter_by_quality(_prepare_documents(docs), quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, from each cluster of duplicate rows, identical texts and near-duplicates.

    Texts without words never match and are kept.
    """
    return drop_near_duplicates(_prepare_documents(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and ``[CARD]``, and recompute ``n_chars``.

    No rows are dropped. A null text stays null, with 0 characters.
    """
    return redact_pii(_prepare_documents(docs)).withColumn(
        "n_chars", coalesce(length("text"), lit(0)).cast("long")
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones to nearly equal shares of the input's total word count.

    A document gets one row each time it is sampled, up to four. A null source is treated as a separate source.
    """
    return mix_sources(_prepare_documents(docs)).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids`` (empty for a null text) and whether they decode back to the exact text."""
    encoded = encode_documents(
        _prepare_documents(docs), load_default_codec(), decode=True
    )
    round_trips = (col("decoded") == whole_text("text")).alias("round_trips")
    return encoded.select(
        "doc_id", "lang", "source", "n_chars", "n_tokens", "token_ids", round_trips
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("source_mixing", balance_sources),
    ("bpe_encoding", tokenize),
]


@keep_only_result
def _apply_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *upstream_stages, (_, last_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir))
    return last_stage(docs.sparkSession, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table, writing each output as Parquet to the shared checkpoint folder."""
    return _apply_stages(read_corpus_table(spark, sf_dir, "documents"), sf_dir)


def main() -> None:
    parser = ArgumentParser(
        description="Filter, deduplicate, mask, mix and tokenize a corpus."
    )
    parser.add_argument(
        "--data", required=True, help="folder of the tables documents and labels"
    )
    parser.add_argument(
        "--out", required=True, help="new folder for the tokenized corpus"
    )
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), args.data
    ).write.parquet(args.out)


if __name__ == "__main__":
    main()

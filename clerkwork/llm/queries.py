"""Predefined queries that run the corpus operators over a full table. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha1,
    sha2,
    size,
    transform,
)

from clerkwork.llm.bpe import BytePairCodec, encode_documents
from clerkwork.llm.byte_network import ByteNetwork
from clerkwork.llm.embedding_dedup import link_embeddings
from clerkwork.llm.jaccard_join import jaccard_join
from clerkwork.llm.mixing import mix_sources, token_count
from clerkwork.llm.pii import BASE_RECOGNIZERS, find_pii
from clerkwork.llm.quality import MIN_SCORE, quality_score, train_quality_model
from clerkwork.llm.tables import read_corpus_table, repartition_small_scan
from clerkwork.llm.warc import (
    PAGE_ID_HEADER,
    read_archives,
    resolve_revisits,
    write_archives,
)
from clerkwork.runtime.scratch import materialize, create_scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"


def load_default_codec(folder: str | None = None) -> BytePairCodec:
    """Load the tokenizer from ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return BytePairCodec.load(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate the quality model."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def quality_model(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train a model to predict ``labels.quality``, excluding the held-out documents."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    return train_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_corpus_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document sample, using near-uniform source weights and the corpus size as the token budget."""
    sampled = mix_sources(_read_documents(spark, data_dir))
    return sampled.select(
        "doc_id",
        "source",
        "epoch",
        "position",
        "source_weight",
        token_count().alias("n_tokens"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC, returning each payload's size and SHA-1 and each revisit's original page."""
    folder = create_scratch_folder(spark, "archives")
    write_archives(
        repartition_small_scan(read_corpus_table(spark, data_dir, "pages")), folder
    )
    records = read_archives(spark, folder).select(
        col("headers")[PAGE_ID_HEADER].cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        *("record_type", "record_id", "refers_to", "error"),
    )
    return resolve_revisits(
        materialize(records), "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        *(
            coalesce(name, f"original.{name}").alias(name)
            for name in ("payload_bytes", "payload_digest")
        ),
        "record_type",
        col("original.page_id").alias("refers_to"),
        "error",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, plus counts and a SHA-256 of the base recognizers' spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return find_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its packed token ids and decoded text."""
    encoded = encode_documents(
        _read_documents(spark, data_dir), load_default_codec(), packed=True, decode=True
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``held_out`` flag, quality ``score`` and ``predicted`` label."""
    score = quality_score(quality_model(spark, data_dir))
    scored = _read_documents(spark, data_dir).select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and the number of documents it matches directly."""
    return jaccard_join(_read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count within its label, its connected component and whether deduplication keeps it."""
    linked = link_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    return linked.select("vec_id", "n_links", "component_id", "kept")

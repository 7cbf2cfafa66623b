"""Classify document quality with a byte-level convolutional network."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if

from clerkwork.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    TrainingConfig,
    constant_network,
    split_into_chunks,
    train_network,
)
from clerkwork.llm.sampling import sample_training_rows
from clerkwork.llm.texts import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    text_udf,
    whole_text,
)
from clerkwork.operators.frames import column_named
from clerkwork.runtime.scratch import materialize, scratch_scope

MIN_SCORE = 0.7


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    examples_per_label: int = 2500,
    chunks_per_example: int = 12,
    training: TrainingConfig = TrainingConfig(),
) -> ByteNetwork:
    """Train a model to predict column ``label`` (0 or 1) of ``labels`` from ``docs.text``, joined on ``doc_id``.

    Training uses at most ``examples_per_label`` documents per label and ``chunks_per_example`` chunks spread across
    each document (17 MB by default). The output bias is then adjusted to the class prior of the full labelled set.

    Null ids and labels other than 0 and 1 are ignored. Duplicate rows count once, a document with both labels
    counts for both, and only one text is used per id. With no examples of label 0, the model accepts
    every text; with only examples of label 0, it rejects every text.
    """
    with scratch_scope():
        labelled = labels.select("doc_id", column_named(label).alias("label")).filter(
            col("label").isin(0, 1)
        )
        labelled = materialize(
            labelled.distinct().join(docs.select("doc_id").distinct(), "doc_id")
        )
        n_negative, n_positive = labelled.agg(
            count_if(labelled.label == 0), count_if(labelled.label == 1)
        ).first()
        if not (n_negative and n_positive):
            return constant_network(0 if n_negative else 1)
        sampled_labels = sample_training_rows(
            labelled.filter("label = 0"), n_negative, examples_per_label
        ).union(
            sample_training_rows(
                labelled.filter("label = 1"), n_positive, examples_per_label
            )
        )
        examples = _collect_examples(docs, sampled_labels, chunks_per_example)

    data, offsets = flatten_bytes(examples["chunks"].combine_chunks())
    chunks = data.view(np.int16).reshape(-1, CHUNK_BYTES)
    targets = examples["label"].to_numpy().astype(np.int64)
    network = train_network(
        chunks, np.diff(offsets) // chunks[0].nbytes, targets, training
    )
    return network._replace(
        output_bias=network.output_bias + math.log(n_positive / n_negative)
    )


def _collect_examples(
    docs: DataFrame, sampled_labels: DataFrame, chunks_per_example: int
) -> pa.Table:
    def pack_chunks(texts: pa.Array) -> pa.Array:
        chunks, counts = split_into_chunks(
            *flatten_bytes(texts), at_most=chunks_per_example
        )
        return binary_array(chunks, lengths_to_offsets(counts * CHUNK_BYTES))

    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    chunked = texts.withColumn(
        "chunks", text_udf(pack_chunks, "binary", whole_text("text"))
    )
    examples = chunked.groupBy("label", "doc_id").agg(F.min("chunks").alias("chunks"))
    return examples.toArrow().sort_by([("label", "ascending"), ("doc_id", "ascending")])


def quality_score(model: ByteNetwork, text: str = "text") -> Column:
    """Return the probability of label 1, computed over all bytes of column ``text``. Null or empty texts score 0."""

    def score(texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        return pa.array(model.probabilities(data, offsets) * (np.diff(offsets) > 0))

    return text_udf(score, "double", whole_text(text))


def filter_by_quality(
    docs: DataFrame, model: ByteNetwork, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``min_score``, unchanged. Rows are scored independently."""
    return docs.filter(quality_score(model) >= min_score)

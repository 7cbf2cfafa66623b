from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from clerkwork.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    PADDING,
    ByteNetwork,
    TrainingConfig,
    split_into_chunks,
)
from clerkwork.llm.quality import filter_by_quality, quality_score, train_quality_model
from clerkwork.llm.queries import quality_scores
from clerkwork.llm.texts import flatten_bytes
from tests.llm.corpus import documents, create_df, junk, prose, with_clashing_columns
from tests.support.compare import assert_rows
from tests.support.tables import read_rows

LABEL_SCHEMA = "doc_id BIGINT, quality INT"
FAST_FIT_OPTIONS = {"examples_per_label": 60, "training": TrainingConfig(steps=100)}


@pytest.fixture(scope="module")
def examples(spark) -> tuple:
    rng = Random(17)
    labels = [int(doc_id % 4 > 0) for doc_id in range(200)]
    texts = [(prose if label else junk)(rng, rng.randint(5, 600)) for label in labels]
    edge_case_labels = [
        (None, 0),
        (1, None),
        (2, 7),
        (999, 0),
        (200, 0),
        (200, 1),
        (201, 1),
    ]
    docs = documents(spark, [*texts, None, ""])
    return with_clashing_columns(docs, "label", "quality"), create_df(
        spark, LABEL_SCHEMA, [*enumerate(labels), *edge_case_labels]
    )


@pytest.fixture(scope="module")
def model(examples) -> ByteNetwork:
    return train_quality_model(*examples, **FAST_FIT_OPTIONS)


@pytest.mark.parametrize("length", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 5000])
def test_chunks_cover_every_sliding_window(length):
    def get_windows(symbols: list[int]) -> set[tuple]:
        return {
            tuple(symbols[start : start + FILTER_BYTES])
            for start in range(max(len(symbols) - FILTER_BYTES + 1, 1))
        }

    data = np.random.default_rng(0).integers(256, size=length + 500).astype(np.uint8)
    chunks, counts = split_into_chunks(data, np.array([0, length, len(data)]))
    chunk_windows = set().union(
        *(
            get_windows(chunk[chunk != PADDING].tolist())
            for chunk in chunks[: counts[0]]
        )
    )
    assert chunk_windows == get_windows(data[:length].tolist())


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(1)
    network = ByteNetwork(*(rng.normal(0, 0.3, weights.shape) for weights in model))
    data, offsets = flatten_bytes(
        pa.array([rng.bytes(2 * CHUNK_BYTES - 30) for _ in range(4)])
    )
    labels = np.array([0, 1, 1, 0])

    def loss(name: str, delta: np.ndarray) -> float:
        probs = network._replace(
            **{name: getattr(network, name) + delta}
        ).probabilities(data, offsets)
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for name, gradient in (
        network.gradients(split_into_chunks(data, offsets)[0], labels)._asdict().items()
    ):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=0.03
        )


def test_filters_unseen_documents_by_full_text_quality(spark, model):
    rng = Random(18)
    high_quality = [prose(rng, 200) for _ in range(50)] * 2 + [
        f"{junk(rng, 5000)} {prose(rng, 200_000)}"
    ]
    low_quality = [junk(rng, 200) for _ in range(50)] + [
        f"{prose(rng, 5000)} {junk(rng, 200_000)}",
        None,
        "",
    ]
    docs = with_clashing_columns(documents(spark, high_quality + low_quality), "score")
    filtered = filter_by_quality(docs, model)
    assert filtered.columns == docs.columns
    assert_rows(filtered.select("doc_id"), zip(range(len(high_quality))))
    assert_rows(filter_by_quality(documents(spark, []), model), [])


def test_training_is_independent_of_partitioning_and_duplicate_rows(examples, model):
    retrained = train_quality_model(
        *(df.union(df).repartition(3) for df in examples), **FAST_FIT_OPTIONS
    )
    assert all(np.array_equal(*weights) for weights in zip(model, retrained))


@pytest.mark.parametrize("labels, score", [([], 1.0), ([(0, 1)], 1.0), ([(0, 0)], 0.0)])
def test_model_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = documents(spark, ["some text", None])
    model = train_quality_model(docs, create_df(spark, LABEL_SCHEMA, labels))
    assert_rows(docs.select("doc_id", quality_score(model)), [(0, score), (1, 0.0)])


def test_held_out_accuracy_on_the_sample_corpus(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    rows = quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from clerkwork.llm.bpe import decode_documents
from clerkwork.llm.queries import load_default_codec
from clerkwork.llm.tables import DOCUMENT_COLUMNS
from tests.llm.corpus import edited, create_df, junk, prose, with_clashing_columns

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
CLEAN, SMALL_SOURCE = range(120), range(20)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    rng = Random(22)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [prose(rng, 200) for _ in CLEAN]
    # This email address is synthetic.
    texts[0] += " nobody@example.org"
    texts += [junk(rng, 200) for _ in range(30)] + [
        texts[1],
        edited(rng, texts[2], 2),
        None,
        "",
    ]
    rows = [
        (n, text, "xx", "small" if n in SMALL_SOURCE or n >= 120 else "hot", 0)
        for n, text in enumerate(texts)
    ]
    create_df(spark, SCHEMA, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels = create_df(
        spark, "doc_id BIGINT, quality INT", [(n, int(n in CLEAN)) for n in range(150)]
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, corpus_dir):
    rows = decode_documents(
        corpus_pipeline.run(spark, corpus_dir), load_default_codec()
    ).collect()
    sample_counts = Counter(row.doc_id for row in rows)
    assert set(sample_counts) < set(CLEAN) and all(
        sample_counts[doc_id] >= 2 for doc_id in SMALL_SOURCE
    )
    assert all(
        row.round_trips and row.n_chars == len(row.decoded) and "@" not in row.decoded
        for row in rows
    )
    assert {row.doc_id for row in rows if row.decoded.endswith("[EMAIL]")} == {0}


@pytest.mark.parametrize("place, survivors", list(enumerate([4, 5, 6, 6, 6])))
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, corpus_dir, place, survivors
):
    rng, (_, stage) = Random(23), corpus_pipeline.STAGES[place]
    rows = [(1, prose(rng, 99))] * 2 + [
        (None, prose(rng, 99)),
        (2, None),
        (3, ""),
        (4, prose(rng, 99_999)),
    ]
    docs = with_clashing_columns(
        create_df(spark, SCHEMA, rows), "epoch", "token_ids", "pii"
    )
    result = stage(spark, docs, corpus_dir)
    assert len(result.collect()) == survivors
    assert (
        stage is corpus_pipeline.tokenize
        or result.dtypes == docs.select(*DOCUMENT_COLUMNS).dtypes
    )
    assert stage(spark, create_df(spark, SCHEMA, []), corpus_dir).collect() == []

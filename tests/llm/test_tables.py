from __future__ import annotations

import pytest

from clerkwork.llm import tables
from tests.llm.corpus import get_executed_plan


@pytest.mark.parametrize(
    "files, limit, shuffled", [(1, 1 << 30, True), (1, 10, False), (2, 1 << 30, False)]
)
def test_only_a_single_small_file_is_repartitioned(
    spark, tmp_path, monkeypatch, files, limit, shuffled
):
    monkeypatch.setattr(tables, "MAX_ROW_GROUP_BYTES", limit)
    data_dir = f"{tmp_path}/é 100%25+"
    spark.range(10, numPartitions=files).write.parquet(f"{data_dir}/documents.parquet")
    result = tables.repartition_small_scan(
        tables.read_corpus_table(spark, data_dir, "documents")
    )
    assert ("Exchange" in get_executed_plan(result)) == shuffled

from __future__ import annotations

import os
import time
import tracemalloc
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from clerkwork.runtime.batches import rebatch_by_group
from clerkwork.runtime.files import FolderFiles
from clerkwork.runtime.lock import RunInProgress, exclusive_run
from clerkwork.runtime.scratch import create_scratch_folder, scratch_scope
from clerkwork.runtime.tasks import map_records, run_concurrently
from clerkwork.sources.listing import scan_file_manifest, walk_files
from tests.support.compare import assert_rows


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_scoped_folders(spark):
    unscoped_path = to_local_path(create_scratch_folder(spark, "kept"))
    with scratch_scope():
        scoped_paths = [
            create_scratch_folder(spark, "a"),
            *run_concurrently(spark, [lambda: create_scratch_folder(spark, "b")]),
        ]
        assert all(to_local_path(path).exists() for path in scoped_paths)
    assert not any(to_local_path(path).exists() for path in scoped_paths)
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    assert unscoped_path.exists() and unscoped_path.parent == to_local_path(
        checkpoint_dir
    )


def test_scratch_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/home/clerk/spark-warehouse"},
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None),
        _jsc=SimpleNamespace(sc=lambda: SimpleNamespace(isLocal=lambda: False)),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "any")


def test_rebatch_splits_on_group_boundaries():
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 4, 5, 5, 5]
    batches = [
        pa.record_batch({"key": keys[start : start + 5]}) for start in (0, 5, 10)
    ]
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"], rows=2)
    ]
    assert [key for batch_keys in rebatched for key in batch_keys] == keys
    assert len(rebatched) > 3 and sum(
        len(set(batch_keys)) for batch_keys in rebatched
    ) == len(set(keys))


def test_map_records_converts_batch_lazily(spark):
    row_count, content_bytes = 2000, 10_000

    def measure_peak_memory(records):
        tracemalloc.start()
        ids = [
            record["id"]
            for record in records
            if len(record["content"]) == content_bytes
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        yield {"ids": ids, "peak": peak_bytes}

    df = spark.range(row_count, numPartitions=1).selectExpr(
        "id", f"BINARY(repeat('x', {content_bytes})) AS content"
    )
    (result,) = map_records(
        df, measure_peak_memory, "ids ARRAY<BIGINT>, peak BIGINT", df.columns
    ).collect()
    assert result.ids == list(range(row_count))
    # The Arrow batch itself accounts for one copy of the data.
    assert result.peak < 1.5 * row_count * content_bytes


def test_lock_rejects_concurrent_runs_until_released(spark, tmp_path):
    lease = timedelta(seconds=3)
    with exclusive_run(spark, str(tmp_path), lease):
        time.sleep(lease.total_seconds() + 0.5)
        for _ in range(2):
            with pytest.raises(RunInProgress), exclusive_run(
                spark, str(tmp_path), lease
            ):
                pass
    with exclusive_run(spark, str(tmp_path), lease):
        pass
    assert list(tmp_path.iterdir()) == []


def test_lock_lease_expires_after_crash(spark, tmp_path):
    heartbeat = tmp_path / "claim-crashed" / "heartbeat"
    heartbeat.parent.mkdir()
    heartbeat.touch()
    os.utime(heartbeat, (time.time() - 3600,) * 2)
    with exclusive_run(spark, str(tmp_path)):
        assert heartbeat.exists()


def test_failed_write_preserves_existing_file(tmp_path):
    (tmp_path / "a.gz").write_bytes(b"old")
    files = FolderFiles(f"file:{tmp_path}")
    with pytest.raises(ZeroDivisionError), files.writer("a.gz") as stream:
        stream.write(b"half")
        raise ZeroDivisionError
    assert files.read("a.gz") == b"old"
    assert os.listdir(tmp_path) == ["a.gz"]


@pytest.mark.parametrize("name", ["../x", "/x", "a/../../x", "", "a\0b"])
def test_rejects_path_traversal_and_invalid_file_names(tmp_path, name):
    with pytest.raises(OSError, match="inside the folder"):
        FolderFiles(f"file:{tmp_path}").read(name)


def test_listings_include_files_skipped_by_spark(spark, tmp_path):
    root = tmp_path / "a b%20#"
    sizes = {
        "empty.txt": 0,
        "_first.txt": 1,
        "é (1):*.txt": 2,
        "sub/inner.txt": 3,
        "sub/deep/last": 4,
    }
    for name, size in sizes.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(b"x" * size)
    expected = [(name, name.rpartition("/")[2], size) for name, size in sizes.items()]
    assert_rows(scan_file_manifest(spark, str(root)), expected[:3])
    assert_rows(scan_file_manifest(spark, str(root), ["sub", "absent"]), expected[3:4])
    assert_rows(walk_files(spark, str(root)), expected)

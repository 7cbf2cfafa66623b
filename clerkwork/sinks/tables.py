"""Parquet tables with idempotent writes.

Each write is staged in a hidden folder, moved into place, and committed by creating an empty marker file of the
same name in ``_complete``. Readers therefore never see a partial write, even where folder renames are not atomic,
as in an object store. Retrying a committed write is a no-op, and stored files are never modified or deleted. Each
table expects one writer at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import StructType

from clerkwork.operators.frames import all_of, create_empty_df
from clerkwork.operators.pruning import build_pushdown_filter
from clerkwork.runtime import folders
from clerkwork.runtime.scratch import materialize, scratch_scope
from clerkwork.runtime.tasks import run_concurrently

log = logging.getLogger(__name__)

_MARKER_FOLDER = "_complete"


def _publish(
    spark: SparkSession, folder: str, name: str, write: Callable[[str], object]
) -> None:
    target = f"{folder}/{name}"
    marker = f"{folder}/{_MARKER_FOLDER}/{name}"
    if folders.exists(spark, marker):
        log.info("%s is already complete", target)
        return
    staging_path = f"{folder}/_attempt-{uuid.uuid4().hex}"
    write(staging_path)
    if folders.exists(spark, target):
        log.warning("Setting aside what an interrupted move left in %s", target)
        folders.rename(spark, target, f"{staging_path}-interrupted")
    folders.rename(spark, staging_path, target)
    folders.touch(spark, marker)
    log.info("Published %s", target)


def _list_published(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    markers = folders.modification_times(spark, f"{folder}/{_MARKER_FOLDER}")
    names = markers and markers.keys() & folders.modification_times(spark, folder)
    return sorted(
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    )


def _create_reader(
    spark: SparkSession, schema: StructType | str | None
) -> DataFrameReader:
    return spark.read if schema is None else spark.read.schema(schema)


def _empty_table(
    spark: SparkSession, folder: str, schema: StructType | str | None
) -> DataFrame:
    if schema is None:
        raise FileNotFoundError(f"Nothing has been written to {folder} yet")
    return create_empty_df(spark, schema)


class HistoryTable:
    """An append-only table with one ``run=<id>`` partition per run, readable by any Parquet reader.

    If ``schema`` is given, the table can be read before its first append.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.folder = folder
        self._schema = schema

    def append(self, df: DataFrame, run_id: int | str) -> None:
        """Append the rows of a run, unless that run is already committed."""
        _publish(self.spark, self.folder, f"run={run_id}", df.write.parquet)
        self._schema = self._schema or df.schema

    def run_ids(self) -> list[str]:
        """Return the committed run IDs in lexicographic order."""
        return _list_published(self.spark, self.folder, "run=")

    def read(self, run_id: int | str | None = None) -> DataFrame:
        """Read all committed runs, or only ``run_id`` if given."""
        paths = [
            f"{self.folder}/run={run}"
            for run in (self.run_ids() if run_id is None else [run_id])
        ]
        if not paths:
            return _empty_table(self.spark, self.folder, self._schema)
        return _create_reader(self.spark, self._schema).parquet(*paths)


class RunStore:
    """The output tables of a job, stored as ``run=<id>/<table>``. Each run commits all its tables atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._schemas: dict[str, StructType] = {}

    def run_ids(self) -> list[int]:
        """Return the committed run IDs, oldest first."""
        return sorted(map(int, _list_published(self.spark, self.folder, "run=")))

    def is_due(self, run_id: int) -> bool:
        """Return whether the run is uncommitted. Raise ``ValueError`` if a new run precedes a committed one."""
        return _is_next_version(run_id, self.run_ids(), self.folder)

    def publish(self, run_id: int, tables: Mapping[str, DataFrame]) -> None:
        def write_tables(staging_path: str) -> None:
            writes = [
                partial(df.write.parquet, f"{staging_path}/{name}")
                for name, df in tables.items()
            ]
            run_concurrently(self.spark, writes)

        _publish(self.spark, self.folder, f"run={run_id}", write_tables)
        self._schemas.update({name: df.schema for name, df in tables.items()})

    def table(self, name: str, run_id: int | None = None) -> DataFrame:
        """Read a table from one run, by default the latest."""
        return self._read(name, self.run_ids()[-1:] if run_id is None else [run_id])

    def history(self, name: str, since: int = 0) -> DataFrame:
        """Read a table across all committed runs whose ID is at least ``since``."""
        return self._read(
            name, [run_id for run_id in self.run_ids() if run_id >= since]
        )

    def _read(self, name: str, run_ids: list[int]) -> DataFrame:
        if not run_ids:
            raise FileNotFoundError(f"No run has completed in {self.folder} yet")
        paths = [f"{self.folder}/run={run_id}/{name}" for run_id in run_ids]
        return _create_reader(self.spark, self._schemas.get(name)).parquet(*paths)


def _is_next_version(version: int, committed: list[int], folder: str) -> bool:
    if version in committed:
        return False
    if committed and version < committed[-1]:
        raise ValueError(
            f"{version} comes before {committed[-1]}, which {folder} already holds"
        )
    return True


class _ChangeLayer(NamedTuple):
    """A folder containing the net changes of versions ``first`` through ``last``."""

    first: int
    last: int
    path: str


class KeyedTable:
    """A merge-on-read table in which an upsert replaces rows for existing keys and inserts rows for new keys.

    Each upsert writes only its own rows, as the layer ``changes/version=<n>``. When there are more than
    ``compact_after`` layers, the latest are compacted into ``snapshots/version=<first>-<last>``. An older layer is
    included only once the later ones total half its size, so write cost scales with the changes rather than the
    table size. Key comparisons are null-safe.

    Files are sorted by key, so a lookup of a few values of the first key column skips most of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
        compact_after: int = 30,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self._schema = schema
        self._compact_after = compact_after

    def exists(self) -> bool:
        return bool(self._versions())

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as ``version``, by default the next one, and return that version's stored rows.

        An already committed version is left unchanged.
        """
        versions = self._versions()
        if version is None:
            version = versions[-1] + 1 if versions else 0
        self._schema = self._schema or df.schema
        if _is_next_version(version, versions, self.folder):
            self._write("changes", version, df)
            self._compact()
        return _create_reader(self.spark, self._schema).parquet(
            self._path("changes", version)
        )

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Union ``df`` with the stored rows for the same keys, apply ``combine`` and upsert the result.

        ``df`` should already be aggregated per key in the same way as ``combine`` would aggregate it.
        """
        with scratch_scope():
            if self.exists():
                batch_df = materialize(df)
                df = combine(self.lookup(batch_df).unionByName(batch_df))
            self.upsert(df, version)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current rows, optionally filtering by key with ``key_filter`` before any shuffle."""
        layers = self._layers()
        if not layers:
            return _empty_table(self.spark, self.folder, self._schema)
        return self._overlay(layers, key_filter)

    def lookup(
        self, keys_df: DataFrame, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the current rows matching ``keys_df`` on all key columns, or on the key prefix ``keys``."""
        predicate = build_pushdown_filter(keys_df, self.keys[0])
        return self.read(
            lambda df: _null_safe_join(
                df.filter(predicate), keys_df, keys or self.keys, "left_semi"
            )
        )

    def superseded(self) -> list[str]:
        """Return the folders that the current table state no longer depends on and that can be cleaned up."""
        active = {*self._layers(), *self._stored("changes")[-1:]}
        return [
            layer.path
            for layer in self._stored("snapshots") + self._stored("changes")
            if layer not in active
        ]

    def _overlay(
        self, layers: list[_ChangeLayer], key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        base_df = key_filter(
            _create_reader(self.spark, self._schema).parquet(layers[0].path)
        )
        if len(layers) == 1:
            return base_df
        version = regexp_extract("_metadata.file_path", "([0-9]+)/[^/]+$", 1).cast(
            "long"
        )
        deltas_df = self.spark.read.schema(base_df.schema).parquet(
            *(layer.path for layer in layers[1:])
        )
        changes_df = key_filter(deltas_df.withColumn("_version", version))
        versioned_df = changes_df.withColumn(
            "_newest", F.max("_version").over(Window.partitionBy(*self.keys))
        )
        latest_df = versioned_df.filter(col("_version") == col("_newest")).select(
            *base_df.columns
        )
        return _null_safe_join(base_df, changes_df, self.keys, "left_anti").unionByName(
            latest_df
        )

    def _compact(self) -> None:
        layers = self._layers()
        if len(layers) <= self._compact_after:
            return
        sizes = [folders.size(self.spark, layer.path) for layer in layers]
        eligible_indices = (
            index
            for index, size in enumerate(sizes[:-1])
            if 2 * sum(sizes[index + 1 :]) >= size
        )
        layers_to_compact = layers[next(eligible_indices, len(layers) - 2) :]
        compacted_df = self._overlay(
            layers_to_compact, lambda df: df
        ).repartitionByRange(*self.keys)
        self._write(
            "snapshots",
            f"{layers_to_compact[0].first}-{layers_to_compact[-1].last}",
            compacted_df,
        )

    def _path(self, kind: str, version: int | str) -> str:
        return f"{self.folder}/{kind}/version={version}"

    def _stored(self, kind: str) -> list[_ChangeLayer]:
        spans = {
            name: name.split("-")
            for name in _list_published(self.spark, f"{self.folder}/{kind}", "version=")
        }
        return sorted(
            _ChangeLayer(int(span[0]), int(span[-1]), self._path(kind, name))
            for name, span in spans.items()
        )

    def _versions(self) -> list[int]:
        return [layer.last for layer in self._stored("changes")]

    def _layers(self) -> list[_ChangeLayer]:
        """Return the minimal set of layers covering all versions, oldest first."""
        layers: list[_ChangeLayer] = []
        stored_layers = self._stored("snapshots") + self._stored("changes")
        for layer in sorted(
            stored_layers, key=lambda layer: (layer.first, -layer.last)
        ):
            if not layers or layer.first > layers[-1].last:
                layers.append(layer)
        return layers

    def _write(self, kind: str, version: int | str, df: DataFrame) -> None:
        writer = df.sortWithinPartitions(*self.keys).write
        _publish(
            self.spark, f"{self.folder}/{kind}", f"version={version}", writer.parquet
        )


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    keys_df = right_df.select(*(col(key).alias(f"_{key}") for key in keys)).distinct()
    return left_df.join(
        keys_df, all_of(col(key).eqNullSafe(col(f"_{key}")) for key in keys), how
    )

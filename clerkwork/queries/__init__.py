"""Predefined jobs and reports over a folder of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its tables
and files to scratch space, then read back and return the output. Each module has a companion ``*_sql``
module with equivalent DuckDB SQL, which the tests use as a reference implementation.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

AREAS = ("ranges", "addresses", "orders", "workbooks", "ingest", "quotes")


def get_queries(area: str) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions defined in the module for ``area`` (one of ``AREAS``), keyed by name."""
    module = importlib.import_module(f"{__name__}.{area}")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

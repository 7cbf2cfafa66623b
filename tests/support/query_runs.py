"""Run the built-in queries once and share the results across tests."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from clerkwork.queries import get_queries


class QueryResultCache:
    """Cache of query results for one data directory.

    Queries on small tables spend most of their time waiting, so the first request runs all queries in the same
    module concurrently. A query's exception is raised only in the test that requests its result.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir
        self._runs: dict[Callable, Future] = {}

    def __call__(self, query: Callable) -> DataFrame:
        if query not in self._runs:
            module_name = query.__module__.rpartition(".")[2]
            with ThreadPoolExecutor(5) as pool:
                self._runs |= {
                    query_fn: pool.submit(self._run, query_fn)
                    for query_fn in get_queries(module_name).values()
                }
        return self._runs[query].result()

    def _run(self, query: Callable) -> DataFrame:
        return query(self._spark, self._data_dir).checkpoint()

"""Helpers for creating sessions, temporarily overriding configuration and running Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # The jobs plan many wide queries; these three settings reduce the per-query overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "spintally", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings, overridden by `conf`. The library accepts any session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_CONF, **(conf or {})})
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply `conf` to the clone."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(conf)
    )


def rebind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind the plan of `df` to another session. File splits still follow the session that opened the files."""
    plan = df._jdf.queryExecution().analyzed()
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, plan
        ),
        spark,
    )


def with_conf(df: DataFrame, conf: Mapping[str, str]) -> DataFrame:
    """Bind `df` to a clone of its session with `conf` applied, so other threads' queries are unaffected."""
    return rebind_to_session(df, clone_session(df.sparkSession, conf))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, before any AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently in the caller's job group."""
    inherit_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(inherit_context(action)) for action in actions]
        return [future.result() for future in futures]

"""Intermediate tables kept in the shared folder of the cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrail import workspace

#: Up to so many ids are sent to all tasks to find their documents.
FEW_IDS = 2_000_000

#: Folders of the tables written since the innermost ``brief_tables`` began.
_brief: ContextVar[list[str] | None] = ContextVar("brief", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the session's shared folder and read it back.

    The written table cuts the lineage: what is built on it survives lost executors without
    computing the earlier steps again, and Spark knows its true size when it plans joins.
    """
    path = workspace.job_folder(df.sparkSession, f"llm/{name}")
    if (brief := _brief.get()) is not None:
        brief.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def brief_tables(spark: SparkSession) -> Iterator[None]:
    """Delete what ``stored`` writes inside this block when it ends; nothing may read those tables later."""
    paths: list[str] = []
    outer = _brief.set(paths)
    try:
        yield
    finally:
        _brief.reset(outer)
        for path in paths:
            workspace.remove_own_folder(spark, path)


def stored_result(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``make`` returns, and delete the tables that it stored on the way."""
    outer = _brief.get()
    with brief_tables(spark):
        df = make()
        inner = _brief.set(outer)
        try:
            return stored(df, name)
        finally:
            _brief.reset(inner)


def stored_ids(ids: DataFrame, name: str) -> DataFrame:
    """The distinct rows of ``ids``, to be joined with documents without moving the texts if they are few."""
    ids = stored(ids.distinct(), name)
    return F.broadcast(ids) if ids.count() <= FEW_IDS else ids

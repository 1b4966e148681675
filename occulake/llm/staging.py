"""Intermediate tables of the corpus operators, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from occulake.session import work_dir


def written(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame once and read it back: later steps scan the table, which
    outlives the executors that made it."""
    path = work_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)

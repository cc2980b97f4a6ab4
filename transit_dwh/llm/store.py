"""Intermediate tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from transit_dwh.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame below the cluster's shared folder and read it back.

    Later steps then neither repeat its work nor depend on the executors that
    did it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

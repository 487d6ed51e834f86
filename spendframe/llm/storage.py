"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendframe.context import new_run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write `df` once to the cluster's shared folder and read it back.

    What follows starts from the files, so a lost executor never makes earlier steps run again
    and a table used several times is computed once.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

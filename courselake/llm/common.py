"""Table access and staging shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courselake.session import run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage with files that every executor can read, so a lost executor costs a
    re-read instead of the work done so far, and later steps know the table's real size.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

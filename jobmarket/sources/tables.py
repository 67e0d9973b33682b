"""Typed reads and new-path writes of the job-board tables.

A folder of tables holds one Parquet file or folder per table, named
``<table>.parquet``.  Updates never modify a table in place: each job writes
its result to a new folder and returns the table read back from there, which
also cuts the lineage of long job chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobmarket.session import new_run_dir
from jobmarket.sources.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its explicit schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], TABLES[name])


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the stored table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(frames: dict[str, DataFrame], run_dir: str) -> dict[str, DataFrame]:
    """Write several tables of one run in the given order; later ones last.

    Callers order the dict so that statuses are written after the results they
    describe: a run that stops half way leaves statuses untouched, and a re-run
    converges.
    """
    return {name: write_table(df, table_path(run_dir, name)) for name, df in frames.items()}


def run_dir_for(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir if out_dir else new_run_dir(spark, job)

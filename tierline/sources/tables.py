"""Readers for the named input tables.

Each input lives as ``<data_dir>/<name>.parquet``. Reading applies the
library's explicit schema, so a type change in the files fails loudly at the
scan instead of silently changing results downstream. Parquet scans prune
columns and push filters down on their own; nothing here reads eagerly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline import schemas
from tierline.session import new_run_folder


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named input table with its declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, data_dir, n) for n in names]


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared run folder and return a scan of it.

    Later steps read the files instead of recomputing ``df``, and a lost
    executor costs only the tasks that it ran. The files stay until whoever
    owns the shared folder expires its ``runs`` subfolder, because the
    returned DataFrame is lazy.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Count the complete runs of a job that writes each run into folders of its own."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tierline.sources import write_parquet


def completed_runs(spark: SparkSession, out_dir: str) -> int:
    """How many runs are complete; they are numbered from 0."""
    try:
        completed = spark.read.schema("number int").parquet(f"{out_dir}/completed")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    return completed.select("number").distinct().count()


def complete_run(spark: SparkSession, out_dir: str, run: int) -> None:
    """Count run number ``run`` as complete from now on."""
    write_parquet(spark.createDataFrame([(run,)], "number int").coalesce(1), f"{out_dir}/completed/run={run}")

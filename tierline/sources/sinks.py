"""Sinks: catalog tables, CSV exports and date-partitioned tables.

Every writer replaces earlier output at its target, so rerunning a job after
a failure leaves the same result as one clean run. Writers take explicit
paths; nothing here picks a folder on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sql_text(value: str) -> str:
    """``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _fits(spark: SparkSession, name: str, df: DataFrame, fmt: str) -> bool:
    """Whether the table ``name`` exists, without partitions, and has the columns of ``df`` in ``fmt``."""
    if not spark.catalog.tableExists(name):
        return False
    about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    same = [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in df.schema]
    return same and about.get("Provider") == fmt and "# Partition Information" not in about


def save_table(
    df: DataFrame,
    name: str,
    path: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Replace the table ``name`` (stored below ``path``) with ``df``; read it back.

    The table is external: ``path`` must be reachable by every executor. Each
    save writes a new folder below it, and the table moves there only once
    all files are written. A failed write therefore leaves the earlier table
    as it was, and a table can be replaced by a query over itself. If columns
    and format stay the same and there are no partitions, the name moves in one
    step and readers find either table; otherwise it is created anew. Folders
    of earlier saves stay until the owner of ``path`` removes them.
    """
    folder = f"{path}/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by or []).format(fmt).save(folder)
    spark = df.sparkSession
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    if not partition_by and _fits(spark, name, df, fmt):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_text(folder)}")
        spark.catalog.refreshTable(name)
        return spark.table(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING {fmt} {parts} LOCATION {sql_text(folder)}")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def save_query(spark: SparkSession, sql: str, name: str, path: str) -> DataFrame:
    """Create or replace table ``name`` from a SQL query."""
    return save_table(spark.sql(sql), name, path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace whatever is at ``path`` with ``df`` as Parquet."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Export ``df`` as headered CSV files into ``path``, replacing old output.

    Dates are written ``yyyy-MM-dd``; decimals keep their scale (``1234.50``).
    ``single_file`` funnels all rows through one task, so it is opt-in.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def read_csv_as_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read headered CSV output back with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    # The writer puts null as an empty field and an empty string as "". With
    # a null marker that never occurs in text, only the missing field reads
    # back as null and the quoted empty string stays empty.
    return (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("nullValue", "\u0000")
        .option("multiLine", True)  # text may hold line breaks
        .schema(schema)
        .csv(path)
    )


def write_by_month(
    df: DataFrame,
    path: str,
    date_col: str,
    order_cols: list[str],
    year_col: str = "order_year",
    month_col: str = "order_month",
    target_partitions: int | None = None,
    replace_all: bool = True,
) -> None:
    """Write ``df`` partitioned by year and month of ``date_col``.

    Rows are range-partitioned on the date and then ``order_cols`` before the
    write: tasks get balanced slices even when one month is much larger than
    the others, and each task writes into only one or two month folders
    instead of one small file per month. ``replace_all`` replaces the whole
    table (a full rebuild); otherwise only the months present in ``df`` are
    replaced and the other months are kept.
    """
    with_parts = df.withColumns(
        {year_col: F.year(date_col).cast("int"), month_col: F.month(date_col).cast("int")}
    )
    n = target_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = with_parts.repartitionByRange(n, F.col(date_col), *[F.col(c) for c in order_cols])
    (
        laid_out.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .partitionBy(year_col, month_col)
        .parquet(path)
    )

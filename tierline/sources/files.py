"""File and catalog sources: CSV, JSON, Parquet, SQL views and tables.

Every reader takes an explicit schema. Type inference is available only on
request because it rewrites values (it turns the zip code ``00501`` into the
number 501).
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | None = None,
    glob: str | None = None,
    header: bool = True,
    infer: bool = False,
) -> DataFrame:
    """Read headered CSV files (a file, a list, or a folder) as one table.

    With ``schema`` the header must name the schema's columns in order
    (``enforceSchema`` is off, so a file with another layout fails instead of
    being merged by position). ``glob`` limits a folder to matching names.
    """
    reader = spark.read.option("header", header).option("mode", "FAILFAST")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def register_csv_view(
    spark: SparkSession, name: str, path: str, schema: T.StructType
) -> DataFrame:
    """Expose a headered CSV file to SQL as a temporary view with a schema."""
    df = read_csv(spark, path, schema)
    df.createOrReplaceTempView(name)
    return spark.table(name)


def csv_path_query(spark: SparkSession, path: str, columns: str = "*", header: bool = False) -> DataFrame:
    """Query CSV files by path, as SQL's ``csv.`path``` does; no table is defined.

    ``columns`` is what the query selects. Without ``header``, first lines are
    data and the columns are ``_c0``, ``_c1``, ...; all columns are text, and
    empty values are null.
    """
    name = path.replace("`", "``")
    return spark.sql(f"SELECT {columns} FROM csv.`{name}` WITH (header = {str(header).lower()})")


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines with an explicit schema."""
    return spark.read.schema(schema).json(path)


def read_parquet(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by (possibly qualified) name."""
    return spark.table(name)


def describe(df: DataFrame) -> DataFrame:
    """Column names and SQL type names of a DataFrame, in column order."""
    spark = df.sparkSession
    rows = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    return spark.createDataFrame(rows, "col_name string, data_type string")


def _first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first of all neighbouring lines that have the same ``file_path``."""
    last = None
    for lines in batches:
        if len(lines):
            paths = lines.column("file_path")
            changed = pc.not_equal(paths[1:], paths[:-1])
            yield lines.filter(pa.concat_arrays([pa.array([paths[0].as_py() != last]), changed]))
            last = paths[-1].as_py()


def file_headers(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """The first line of every file in a folder: ``file_path, header``.

    Lines are read as text. Only splits that start at byte 0 can hold a
    header, and within a split lines keep their order, so the header is the
    earliest such line of each file. Lines pass by one batch at a time; none
    are sorted or shuffled.
    """
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = (
        reader.text(folder)
        .select(F.input_file_name().alias("file_path"), F.col("value").alias("header"),
                F.input_file_block_start().alias("block_start"))
        .filter(F.col("block_start") == 0)
        .select("file_path", "header")
    )
    return lines.mapInArrow(_first_lines, "file_path string, header string")


def header_check(
    spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None
) -> DataFrame:
    """Compare each file's header with the schema's column names.

    Returns ``file_path, header, expected, matches``; names are compared
    after trimming spaces and quotes, case-insensitively, in order.
    """
    expected = ",".join(f.name for f in schema.fields)
    normalized = F.array_join(
        F.transform(
            F.split(F.regexp_replace(F.col("header"), "^\\x{FEFF}", ""), ","),
            lambda c: F.lower(F.trim(F.regexp_replace(c, '"', ""))),
        ),
        ",",
    )
    return file_headers(spark, folder, glob).select(
        "file_path",
        "header",
        F.lit(expected).alias("expected"),
        (normalized == F.lit(expected.lower())).alias("matches"),
    )


def read_checked_csv_folder(
    spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read only the files of ``folder`` whose header matches ``schema``.

    Returns ``(rows, rejected)``: the typed rows of the matching files and
    the header report of the others. The list of matching file paths goes
    through the driver; it holds one short string per file, never data.
    """
    report = header_check(spark, folder, schema, glob)
    # Spark reports file names as URIs, in which a space is %20.
    good = [unquote(r.file_path) for r in report.filter("matches").select("file_path").collect()]
    rejected = report.filter(~F.col("matches"))
    if not good:
        return spark.createDataFrame([], schema), rejected
    rows = read_csv(spark, good, schema)
    return rows, rejected

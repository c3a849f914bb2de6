"""A log of order versions, written batch by batch and folded into a snapshot.

Appending a batch writes only what arrived. The current orders are the
snapshot and the batches since, reduced to the latest version of each order.
Folding writes that result as the new snapshot, after which the folded
batches are no longer read.

The log has two turns and the snapshot two slots. Fold number ``n`` reads
turn and slot ``n % 2`` and writes the other slot; new batches then go to the
other turn. One small file, written last, moves readers and writers on, so a
fold that stops before it has changed nothing that is read and can simply run
again. The folded turn is emptied when its turn comes again. Storage is thus
bounded by two snapshots and the batches of two folds, and a reader that is
still busy when a fold ends finds its files until the next fold.

A version with a later arrival key always wins. So batches may come in any
order, and a batch that is appended or folded twice changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.plans.order_feed import FEED_TYPED_CTES_SQL, accepted_lines, type_lines
from tierline.schemas import ORDER_FEED

KEY = ["arrived_at", "file_name", "line_no"]
VALUES = ["customer_id", "order_date", "status", "total_amount"]
VERSION = (
    "order_id bigint, customer_id bigint, order_date date, status string, total_amount decimal(18,2), "
    "arrived_at timestamp, file_name string, line_no bigint"
)


def latest(versions: DataFrame) -> DataFrame:
    """Per order id, the version with the latest arrival key.

    Such an aggregate sorts its rows. They are dealt out by order first, because a
    task that reads files would sort all rows of a large, well compressed piece.
    """
    return versions.repartition("order_id").groupBy("order_id").agg(F.max(F.struct(*KEY, *VALUES)).alias("_v")).select(
        "order_id", *[F.col(f"_v.{c}").alias(c) for c in [*VALUES, *KEY]]
    )


def folds_done(spark: SparkSession, log_dir: str) -> int:
    try:
        return spark.read.schema("folds int").parquet(f"{log_dir}/folds").select(F.max("folds")).first()[0] or 0
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    """All files below ``folder``; none if nothing was written there yet."""
    try:
        return spark.read.schema(VERSION).option("recursiveFileLookup", True).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # With the limit, the planner knows that there are no rows and drops joins with them.
        return spark.createDataFrame([], VERSION).limit(0)


def start_log(orders: DataFrame, log_dir: str) -> None:
    """Begin a log with ``orders``, which any landing line of the same order replaces."""
    unknown = {"arrived_at": "timestamp", "file_name": "string", "line_no": "bigint"}
    rows = orders.select("order_id", *VALUES, *[F.lit(None).cast(kind).alias(c) for c, kind in unknown.items()])
    latest(rows).write.mode("overwrite").parquet(f"{log_dir}/snapshot/slot=0")


def append_batch(lines: DataFrame, batch_id: int, log_dir: str) -> None:
    """Add the valid landing lines of one batch; a repeated batch replaces itself."""
    turn = folds_done(lines.sparkSession, log_dir) % 2
    versions = latest(accepted_lines(type_lines(lines)))
    versions.write.mode("overwrite").parquet(f"{log_dir}/batches/turn={turn}/batch={batch_id}")


def batch(spark: SparkSession, batch_id: int, log_dir: str) -> DataFrame:
    """The versions that a batch added since the last fold."""
    turn = folds_done(spark, log_dir) % 2
    return _stored(spark, f"{log_dir}/batches/turn={turn}/batch={batch_id}")


def snapshot(spark: SparkSession, log_dir: str) -> DataFrame:
    """The orders as of the last fold, with the arrival key of their version."""
    return _stored(spark, f"{log_dir}/snapshot/slot={folds_done(spark, log_dir) % 2}")


def batches(spark: SparkSession, log_dir: str) -> DataFrame:
    """The versions that all batches added since the last fold."""
    return _stored(spark, f"{log_dir}/batches/turn={folds_done(spark, log_dir) % 2}")


def all_versions(spark: SparkSession, log_dir: str) -> DataFrame:
    """The snapshot and the batches since, with several versions of some orders."""
    return snapshot(spark, log_dir).unionByName(batches(spark, log_dir))


def current_orders(spark: SparkSession, log_dir: str) -> DataFrame:
    """The latest version of every order in the snapshot and the batches since.

    The snapshot has one version of each order, so only the batches are reduced.
    What they leave is hashed and the snapshot is read past it, which spares
    sorting all orders. A task hashes its share of the batches of one fold,
    however many orders there are.
    """
    version = F.struct(*KEY, *VALUES)
    stored = snapshot(spark, log_dir).select("order_id", version.alias("_stored"))
    added = latest(batches(spark, log_dir)).select("order_id", version.alias("_added"))
    newest = stored.join(added.hint("shuffle_hash"), "order_id", "full_outer").select(
        "order_id", F.greatest("_stored", "_added").alias("_v")
    )
    return newest.select("order_id", *[F.col(f"_v.{c}").alias(c) for c in [*VALUES, *KEY]])


def fold(spark: SparkSession, log_dir: str) -> None:
    """Make the current orders the new snapshot and let go of the batches in it."""
    done = folds_done(spark, log_dir)
    other = 1 - done % 2
    current_orders(spark, log_dir).write.mode("overwrite").parquet(f"{log_dir}/snapshot/slot={other}")
    # The batches of the fold before this one, which nobody reads any more.
    spark.createDataFrame([], VERSION).write.mode("overwrite").parquet(f"{log_dir}/batches/turn={other}")
    step = spark.createDataFrame([(done + 1,)], "folds int").coalesce(1)
    step.write.mode("overwrite").parquet(f"{log_dir}/folds/turn={other}")


def log_landing_files(
    spark: SparkSession, landing_path: str, log_dir: str, files_per_batch: int = 1, batches_per_fold: int = 10
) -> None:
    """Stream all landing files available now into the log, folding it now and then.

    ``log_dir/checkpoint`` holds the source offsets, so a later call goes on
    where this one stopped.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, batch_id, log_dir)
        if (batch_id + 1) % batches_per_fold == 0:
            fold(batch.sparkSession, log_dir)

    query = (
        spark.readStream.schema(ORDER_FEED)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_path)
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", f"{log_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ------------------------------------------------ reference SQL (DuckDB)

CURRENT_VERSIONS_SQL = FEED_TYPED_CTES_SQL + """
SELECT order_id, customer_id, order_date, status, total_amount, arrived_at, file_name, line_no FROM accepted
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at DESC, file_name DESC, line_no DESC) = 1
"""

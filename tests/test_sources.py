"""Round trips through the file and catalog sources and sinks."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tierline import schemas
from tierline import sources as src
from tierline.sources.files import file_headers

# Made-up customers: a zip code with a leading zero, a comma in an address,
# an empty email and a null city.
ROWS = [
    (1, "Ann", "Lee", "", "555-000-0001", "1 Main St, Apt 2", "Wenor", "QX", "00501"),
    (2, "Bo", "Öst", "bo@example.com", None, "2 Side St", None, "QY", "1234"),
]


@pytest.fixture
def customers(spark):
    return spark.createDataFrame(ROWS, schemas.SHOPPERS)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_csv_round_trip_keeps_leading_zeros(spark, customers, scratch_dir):
    path = os.path.join(scratch_dir, "csv")
    src.write_csv(customers, path)
    back = src.read_csv(spark, path, schemas.SHOPPERS)
    got = {r.customer_id: r for r in back.collect()}
    assert got[1].zip_code == "00501" and got[2].zip_code == "1234"
    assert got[1].address == "1 Main St, Apt 2"
    assert got[2].city is None


def test_single_file_export(spark, customers, scratch_dir):
    path = os.path.join(scratch_dir, "one")
    src.write_csv(customers, path, single_file=True)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1


def test_inference_is_opt_in(spark, customers, scratch_dir):
    path = os.path.join(scratch_dir, "csv")
    src.write_csv(customers, path)
    inferred = src.read_csv(spark, path, infer=True)
    assert dict(inferred.dtypes)["zip_code"] == "int"
    assert dict(src.read_csv(spark, path).dtypes)["zip_code"] == "string"


def test_folder_with_two_layouts(spark, customers, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    src.write_csv(customers, folder)
    orders = spark.createDataFrame(
        [(10, 1, dt.date(2024, 1, 2), "Shipped", Decimal("3.50"))], schemas.PURCHASES
    )
    orders.write.mode("append").option("header", True).csv(folder)
    # Reading the whole folder against the customer schema fails loudly.
    with pytest.raises(Exception):
        src.read_csv(spark, folder, schemas.SHOPPERS).collect()
    rows, rejected = src.read_checked_csv_folder(spark, folder, schemas.SHOPPERS, glob="*.csv")
    assert _sorted(rows.select("customer_id")) == [(1,), (2,)]
    reported = rejected.collect()
    assert reported and all(not r.matches and r.header.startswith("order_id") for r in reported)


def test_csv_sql_view_and_path_query(spark, customers, scratch_dir):
    path = os.path.join(scratch_dir, "view")
    src.write_csv(customers, path, single_file=True)
    src.register_csv_view(spark, "made_up_customers", path, schemas.SHOPPERS)
    assert spark.sql("SELECT count(*) FROM made_up_customers WHERE zip_code LIKE '0%'").collect()[0][0] == 1
    raw = src.csv_path_query(spark, path)
    assert raw.columns[:2] == ["_c0", "_c1"]
    assert raw.count() == len(ROWS) + 1


def test_json_and_parquet_round_trips(spark, customers, scratch_dir):
    jpath = os.path.join(scratch_dir, "json")
    customers.write.json(jpath)
    assert _sorted(src.read_json(spark, jpath, schemas.SHOPPERS)) == _sorted(customers)
    ppath = os.path.join(scratch_dir, "parquet")
    src.write_parquet(customers, ppath)
    src.write_parquet(customers, ppath)
    assert _sorted(src.read_parquet(spark, ppath, schemas.SHOPPERS)) == _sorted(customers)


def test_table_overwrite_twice_and_from_query(spark, customers, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    src.save_table(customers, "made_up_table", path)
    again = src.save_table(customers.filter(F.col("customer_id") == 1), "made_up_table", path)
    assert _sorted(again.select("customer_id")) == [(1,)]
    assert _sorted(src.read_table(spark, "made_up_table").select("customer_id")) == [(1,)]
    made = src.save_query(
        spark, "SELECT customer_id, upper(state) AS state FROM made_up_table", "made_up_copy",
        os.path.join(scratch_dir, "copy"),
    )
    assert _sorted(made) == [(1, "QX")]


def test_describe_lists_columns_in_order(spark, customers):
    rows = [tuple(r) for r in src.describe(customers).collect()]
    assert rows[0] == ("customer_id", "bigint") and rows[-1] == ("zip_code", "string")
    assert len(rows) == 9


def test_partitioned_table_overwrite_replaces_every_partition(spark, customers, scratch_dir):
    path = os.path.join(scratch_dir, "by_state")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    src.save_table(customers, "made_up_by_state", path, partition_by=["state"])
    again = src.save_table(customers.filter(F.col("state") == "QY"), "made_up_by_state", path, partition_by=["state"])
    assert _sorted(again.select("customer_id")) == [(2,)]
    assert [r[0] for r in spark.sql("SHOW PARTITIONS made_up_by_state").collect()] == ["state=QY"]


def test_failed_or_own_replacement_keeps_the_table(spark, customers, scratch_dir):
    path = os.path.join(scratch_dir, "it's safe")
    src.save_table(customers, "made_up_safe", path)
    broken = customers.withColumn("city", F.raise_error(F.lit("made up failure")).cast("string"))
    with pytest.raises(Exception, match="made up failure"):
        src.save_table(broken, "made_up_safe", path)
    assert _sorted(spark.table("made_up_safe")) == _sorted(customers)
    src.save_query(spark, "SELECT * FROM made_up_safe WHERE customer_id = 1", "made_up_safe", path)
    assert _sorted(spark.table("made_up_safe").select("customer_id")) == [(1,)]


def test_csv_text_with_line_breaks_comes_back(spark, scratch_dir):
    # Made up for the test: text that CSV readers often break on.
    rows = [(1, 'two\nlines, "quoted"'), (2, "back\\slash"), (3, ""), (4, None)]
    path = os.path.join(scratch_dir, "text")
    src.write_csv(spark.createDataFrame(rows, "id int, name string"), path)
    assert _sorted(src.read_csv_as_text(spark, path, ["id", "name"])) == _sorted(
        spark.createDataFrame([(str(i), x) for i, x in rows], "id string, name string")
    )


def test_labelled_rows_pad_missing_columns(spark, customers):
    from tierline.operators import labelled_rows

    ids = customers.select("customer_id")
    both = labelled_rows({"all": customers.select("customer_id", "city"), "ids": ids}, "source")
    rows = sorted((r.source, r.customer_id, r.city) for r in both.collect())
    assert rows == [("all", 1, "Wenor"), ("all", 2, None), ("ids", 1, None), ("ids", 2, None)]


def test_saved_table_moves_without_a_gap(spark, scratch_dir, monkeypatch):
    name, rows = "moved_table", spark.range(3)
    src.save_table(rows, name, scratch_dir)
    statements = []
    real = type(spark).sql

    def noted(self, text, *args, **more):
        statements.append(text.split()[0])
        return real(self, text, *args, **more)

    monkeypatch.setattr(type(spark), "sql", noted)
    # A query over the table itself may replace it.
    assert src.save_table(spark.table(name).filter("id > 0"), name, scratch_dir).count() == 2
    assert "DROP" not in statements and spark.table(name).count() == 2
    other = src.save_table(spark.range(2).selectExpr("id", "id AS more"), name, scratch_dir)
    assert "DROP" in statements and other.columns == ["id", "more"]
    spark.sql(f"DROP TABLE {name}")


def test_headers_are_found_without_sorting_lines(spark, tmp_path):
    for n in range(30):
        (tmp_path / f"{n}.csv").write_text(f"head {n}\n" + "a line\n" * (n % 4))
    (tmp_path / "long.csv").write_text("head long\n" + "a line\n" * 25_000)
    headers = file_headers(spark, str(tmp_path))
    found = {os.path.basename(r.file_path): r.header for r in headers.collect()}
    assert found == {f"{n}.csv": f"head {n}" for n in [*range(30), "long"]}
    assert headers.count() == 31
    assert "Sort" not in headers._jdf.queryExecution().executedPlan().toString()

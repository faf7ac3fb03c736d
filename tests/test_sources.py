"""Readers, writers and layouts on small files written by the test."""

import json
import tempfile
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stratum.functions.documents import extract_quoted_key
from stratum.operators.relational import union_distinct, union_relations
from stratum.plans import workload as W
from stratum.sources.files import list_files, load_csv, load_json_documents, load_parquet_documents, load_seed, load_seed_tables
from stratum.sources.tables import (VersionedTable, append_rows, copy_table, overwrite_table, read_stored,
                                   truncate_reload, write_for_lookup)


def _dir():
    return tempfile.mkdtemp(prefix="sources-", dir="/tmp")


def test_csv_with_quotes_commas_and_header(spark):
    d = _dir()
    # Made-up order lines for the test, with a quoted address holding commas and doubled quotes.
    with open(f"{d}/orders.csv", "w") as f:
        f.write('order_id,address,amount\n')
        f.write('A1,"12 Mill Lane, Block 3, ""The Quai""",10.50\n')
        f.write('A2,Plain Road,\n')
    rows = load_csv(spark, d, "order_id string, address string, amount string").orderBy("order_id").collect()
    assert rows[0].address == '12 Mill Lane, Block 3, "The Quai"' and rows[0].amount == "10.50"
    assert rows[1].amount is None
    seed = load_seed(spark, d).orderBy("order_id").collect()
    assert seed[0].amount == 10.5
    listing = list_files(spark, d).collect()
    assert len(listing) == 1 and listing[0].size_bytes > 0


def test_json_array_document_and_parquet_documents(spark):
    d = _dir()
    # A made-up multi-line feed file: one array of two orders with spaced keys.
    with open(f"{d}/feed.json", "w") as f:
        json.dump([{"Order ID": "X1", "Total Price": "3.5"}, {"Order ID": "X2", "Total Price": 7}], f, indent=2)
    docs = load_json_documents(spark, f"{d}/feed.json")
    assert docs.count() == 1
    orders = docs.select(F.explode(F.try_variant_get("doc", "$", "array<variant>")).alias("o")).select(
        extract_quoted_key("o", "Order ID").alias("id"), extract_quoted_key("o", "Total Price", "double").alias("p"))
    assert sorted(tuple(r) for r in orders.collect()) == [("X1", 3.5), ("X2", 7.0)]
    pq.write_table(pa.table({"Order ID": ["Y1"], "Quantity": [2]}), f"{d}/feed.parquet")
    pdocs = load_parquet_documents(spark, f"{d}/feed.parquet").select(
        extract_quoted_key("doc", "Order ID").alias("id"), extract_quoted_key("doc", "Quantity", "bigint").alias("q"))
    assert tuple(pdocs.first()) == ("Y1", 2)


def test_append_truncate_copy_and_versions(spark):
    d = _dir()
    schema = spark.createDataFrame([], "id long, name string").schema
    src = spark.createDataFrame([("1", "a"), ("2", "b")], "id string, name string")
    append_rows(src, f"{d}/t", schema)
    append_rows(src, f"{d}/t", schema)
    stored = spark.read.parquet(f"{d}/t")
    assert stored.count() == 4 and dict(stored.dtypes)["id"] == "bigint"
    truncate_reload(src, f"{d}/landing", schema)
    truncate_reload(src, f"{d}/landing", schema)
    assert read_stored(spark, f"{d}/landing").count() == 2
    overwrite_table(src.limit(1), f"{d}/landing")
    assert read_stored(spark, f"{d}/landing").count() == 1
    append_rows(src, f"{d}/plain", schema)
    assert copy_table(spark, f"{d}/plain", f"{d}/copy").count() == 2
    table = VersionedTable(spark, f"{d}/versions")
    table.write(src, 0)
    src.limit(1).write.parquet(f"{d}/versions/v=000000000001/unfinished")  # written but never marked committed
    assert table.latest() == 0 and table.read().count() == 2
    table.write(src.limit(1), 1)
    table.write(src.limit(1), 1)  # a replayed write of the same version adds an attempt, not rows
    assert table.latest() == 1 and table.latest(before=1) == 0 and table.read().count() == 1
    assert table.read_upto(1, schema).count() == 3


def test_lookup_layout_has_bloom_filters(spark):
    d = _dir()
    df = spark.range(0, 5000).select(F.format_string("id-%05d", "id").alias("k"), F.col("id").alias("v"))
    write_for_lookup(df, f"{d}/lookup", "k", num_files=4)
    files = [f for f in list_files(spark, f"{d}/lookup", "*.parquet").collect()]
    assert len(files) == 4
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    input_file = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(files[0].path), conf)
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(input_file)
    try:
        column = reader.getFooter().getBlocks().get(0).getColumns().get(0)
        assert column.getPath().toDotString() == "k" and column.getBloomFilterOffset() > 0
    finally:
        reader.close()
    assert read_stored(spark, f"{d}/lookup").where(F.col("k") == "id-00042").first().v == 42


def test_unions_and_empty_global_aggregate(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id long, v string")
    b = spark.createDataFrame([(2,)], "id long")
    rel = union_relations({"first": a, "second": b}).collect()
    assert sorted((r.source_relation, r.id, r.v) for r in rel) == [("first", 1, "x"), ("first", 1, "x"), ("second", 2, None)]
    assert union_distinct(a, a).count() == 1
    items = spark.createDataFrame([(1.0, 2.0, date(2000, 1, 1))], "l_quantity double, l_extendedprice double, l_shipdate date")
    out = W.shipment_range_summary(items.withColumn("l_shipdate", F.col("l_shipdate").cast("timestamp_ntz")))
    row = out.collect()
    assert len(row) == 1 and row[0].count_order == 0 and row[0].sum_qty is None


def test_bucketed_table_rewrites_only_touched_buckets(spark, tmp_path):
    from stratum.sources.tables import BucketedTable
    schema = spark.createDataFrame([], "id long, value string").schema
    table = BucketedTable(spark, str(tmp_path / "t"), ["id"], schema, buckets=8)
    assert table.read().count() == 0
    rows = spark.range(100).selectExpr("id", "'old' value").union(spark.createDataFrame([(None, "old")], schema))
    table.write(rows, table.touched(rows), 0)
    before = table.parts(0)
    assert len(before) == 8 and table.read().count() == 101

    one = spark.createDataFrame([(7, "new")], schema)
    touched = table.touched(one)
    def replace(version):
        others = table.read(version - 1, touched).where("id is null or id != 7")
        table.write(others.union(one), touched, version)
    replace(1)
    after = table.parts(1)
    assert [b for b in before if after[b] != before[b]] == touched and len(touched) == 1
    expected = {(i, "new" if i == 7 else "old") for i in [*range(100), None]}
    assert {tuple(r) for r in table.read().collect()} == expected
    replace(1)  # a replayed batch changes nothing
    assert {tuple(r) for r in table.read().collect()} == expected and table.read().count() == 101

    table.write(spark.createDataFrame([], schema), touched, 2)  # a bucket can become empty
    reopened = BucketedTable(spark, str(tmp_path / "t"), ["id"], schema, buckets=64)
    assert reopened.buckets == 8 and set(reopened.parts()) == set(before) - set(touched)
    assert reopened.read(1).count() == 101 and reopened.read(buckets=touched).count() == 0


def test_employee_load_writes_only_the_parts_it_brings(spark, tmp_path):
    from datetime import datetime
    from decimal import Decimal
    from stratum.plans import employees as E
    # Made-up HR payloads for the test.
    def payloads(*people):
        body = '{{"data": {{"empId": "{0}", "name": "N{0}", "age": "{1}", "gender": "F", "location": "Oslo", "date": "2024-01-01"}}, "metadata": {{"status": "A", "lastModified": "{2}"}}}}'
        return spark.createDataFrame([(body.format(*p), Decimal(i), datetime(2024, 1, 2)) for i, p in enumerate(people)], E.PAYLOAD_SCHEMA)
    load = E.EmployeeLoad(spark, str(tmp_path))
    load.run(payloads(*((i, 30, "2024-01-01T00:00:00Z") for i in range(200))), datetime(2024, 2, 1))
    before = load._target.parts()
    load.run(payloads((5, 31, "2024-02-02T00:00:00Z")), datetime(2024, 3, 1))
    after = load._target.parts()
    assert sum(after[b] != before[b] for b in before) == 1
    ages = {r.employee_id: (r.employee_age, r.insert_dts, r.update_dts) for r in load.target().collect()}
    assert len(ages) == 200 and ages[5] == (31, datetime(2024, 2, 1), datetime(2024, 3, 1))
    assert ages[6] == (30, datetime(2024, 2, 1), datetime(2024, 2, 1)) and load.history().count() == 201


def test_seed_types_follow_from_all_values(spark):
    d = _dir()
    # Made-up seed rows: columns that start empty or with whole numbers, and texts that look like something else.
    with open(f"{d}/seed.csv", "w", newline="") as f:
        f.write('ID,PRICE,DAY,CODE,NOTE,NOTHING\n1,,2024-02-29,7,NA,\n2,3,,x1," a, ""b""\\\nc ",""\n-3,2.5E1,2024-03-01,2024-01-01,null,\n')
    path = f"{d}/tables"
    for _ in range(2):
        loaded = load_seed_tables(spark, {"seed": f"{d}/seed.csv"}, path)["seed"]
    assert [kind for _, kind in loaded.dtypes] == ["bigint", "double", "date", "string", "string", "string"]
    assert sorted(map(tuple, loaded.collect())) == [
        (-3, 25.0, date(2024, 3, 1), "2024-01-01", "null", None), (1, None, date(2024, 2, 29), "7", "NA", None),
        (2, 3.0, None, "x1", ' a, "b"\\\nc ', None)]
    assert loaded.columns == ["id", "price", "day", "code", "note", "nothing"]

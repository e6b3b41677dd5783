"""Sources and sinks on hand-made inputs: stored report files, report
documents, seed bodies, landed lines, versioned folders and round trips."""

from __future__ import annotations

import math

from caisse.plans.batch_clean import rejected_lines
from caisse.plans.batch_raw import export_json_arrays, stage_csv
from caisse.schemas import PRODUCT_REPORT, SALE_DOCS, SALES
from caisse.session import new_work_dir
from caisse.sources.landed import landed_customers, landed_sales
from caisse.sources.sinks import read_quoted_csv, write_quoted_csv
from caisse.sources.store import VersionedFolder, collection

PRODUCT_FILE = "/pig-output/product-analysis/part-r-00000"
CITY_FILE = "/pig-output/city-revenue/part-r-00000"


def test_landed_lines_and_rejects(spark):
    # Made-up landed lines covering header, blank, short, odd numbers and a CR.
    lines = spark.createDataFrame([
        ("/data/sales/s.csv", "\ufeffid,product,quantity,price,date,customer_id"),
        ("/data/sales/s.csv", ""),
        ("/data/sales/s.csv", "s1,P,2.7,10,2024-01-01,c1\r"),
        ("/data/sales/s.csv", "s2,P, 3 ,NaN,,c1"),
        ("/data/sales/s.csv", ",Q,1e3,1299,99,c2"),
        ("/data/sales/s.csv", "s4,R,0,5"),
        ("/data/customers/c.csv", "c1,Ana,a@x,Paris,119\r"),
        ("/data/customers/c.csv", "c2,Bo,b@x,Lyon,120"),
        ("/data/customers/c.csv", ",Cy,c@x,Nice,1"),
    ], "file_name string, line string")
    sales = dict(enumerate(landed_sales(lines).collect()))
    assert sales[2]["quantity"] == 2 and sales[2]["customer_id"] == "c1\r"
    assert sales[3]["quantity"] == 3 and math.isnan(sales[3]["price"]) and sales[3]["date"] is None
    assert sales[4]["id"] is None and sales[4]["price"] == 1299.0 and sales[4]["date"] == "99"
    assert sales[1]["id"] is None
    customers = landed_customers(lines).collect()
    assert [c["age"] for c in customers] == [119, 120, 1]
    reasons = sorted((r["line"], r["reason"]) for r in rejected_lines(lines).collect())
    assert reasons == sorted([
        ("\ufeffid,product,quantity,price,date,customer_id", "price"), ("", "price"),
        ("s2,P, 3 ,NaN,,c1", "price"), ("s4,R,0,5", "quantity"),
        ("c2,Bo,b@x,Lyon,120", "age"), (",Cy,c@x,Nice,1", "id")])


def test_versioned_folder_replace_append(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path / "coll"))
    assert folder.read() is None
    folder.replace(spark.createDataFrame([(1,)], "x int"))
    folder.append(spark.createDataFrame([(2,)], "x int"))
    assert sorted(r.x for r in folder.read().collect()) == [1, 2]
    folder.replace(spark.createDataFrame([(3,)], "x int"))
    assert [r.x for r in folder.read().collect()] == [3]
    # A version without its commit marker is never read.
    (tmp_path / "coll" / "v999999999999999-deadbeef-base").mkdir()
    assert [r.x for r in folder.read().collect()] == [3]


def test_csv_round_trip_of_awkward_text(spark):
    # Made-up product names with commas, quotes, line breaks and spaces.
    names = ['plain', 'with, comma', 'say "hi"', 'two\nlines', '  padded  ', '', None, 'crlf\r\n']
    rows = [(n, i, i, 1.5 * i, float("nan") if i == 3 else 1e7 * i) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, PRODUCT_REPORT)
    folder = VersionedFolder(spark, new_work_dir(spark, "csv-test"))
    write_quoted_csv(df, folder)
    back = read_quoted_csv(spark, folder.current_paths(), PRODUCT_REPORT).collect()
    got = sorted(((r["product"], r["total_sales"]) for r in back), key=lambda t: t[1])
    assert got == [(n, i) for i, n in enumerate(names)]
    assert any(math.isnan(r["total_revenue"]) for r in back)
    staged = VersionedFolder(spark, new_work_dir(spark, "stage-test"))
    sales = spark.createDataFrame([("s1", "x, y", 2, 12345678.9, "", None)], SALES)
    stage_csv(sales, staged)
    text = "".join(r.value for r in spark.read.text(staged.current_paths()).collect())
    assert "12345678.9" in text and "E7" not in text and '"x, y"' in text
    assert read_quoted_csv(spark, staged.current_paths(), SALES).collect() == sales.collect()


def test_json_array_export(spark):
    docs = spark.createDataFrame([
        ("d1", "s1", 'a "quoted" é', 1, float("nan"), None, "c1"),
        ("d2", None, "b", None, 2.5, "2024-02-29", None),
    ], SALE_DOCS).repartition(2)
    folder = VersionedFolder(spark, new_work_dir(spark, "export-test"))
    version = export_json_arrays(docs, folder)
    for name, size in folder.files(version):
        text = spark.read.text(f"{version}/{name}", wholetext=True).first()[0]
        assert text.startswith("[") and text.rstrip().endswith("]")
    back = {r["_id"]: r for r in spark.read.option("multiLine", "true").schema(SALE_DOCS)
            .json(version).collect()}
    assert back["d1"]["product"] == 'a "quoted" é' and math.isnan(back["d1"]["price"])
    assert back["d2"]["id"] is None and back["d2"]["price"] == 2.5


def test_collection_helper_paths(spark, tmp_path):
    c = collection(spark, str(tmp_path), "sales")
    assert c.path.endswith("/collections/sales")

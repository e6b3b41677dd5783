"""The application's own small sample (16 sales, 13 customers; the CSV
extract is its first 15 and 12 rows) against hand-computed results."""

from __future__ import annotations

import datetime

import pytest

from caisse.operators import aggregates as agg
from caisse.plans.batch_clean import run_clean_batch
from caisse.schemas import CUSTOMER_DOCS, SALE_DOCS

PRICES = {"Samsung Galaxy S24": 899.99, "Laptop Dell XPS": 1299.99, "MacBook Pro": 2299.99,
          "iPhone 15": 999.99, "iPad Air": 649.99, "AirPods Pro": 279.99}
# sale id: (product, quantity, customer id)
SALES = {
    "s001": ("Laptop Dell XPS", 1, "c001"), "s002": ("iPhone 15", 2, "c002"),
    "s003": ("Samsung Galaxy S24", 1, "c003"), "s004": ("MacBook Pro", 1, "c004"),
    "s005": ("iPad Air", 3, "c005"), "s006": ("AirPods Pro", 2, "c001"),
    "s007": ("Laptop Dell XPS", 1, "c006"), "s008": ("Samsung Galaxy S24", 2, "c007"),
    "s009": ("iPhone 15", 1, "c008"), "s010": ("MacBook Pro", 1, "c009"),
    "s011": ("AirPods Pro", 4, "c010"), "s012": ("iPad Air", 1, "c002"),
    "s013": ("Laptop Dell XPS", 2, "c003"), "s014": ("iPhone 15", 1, "c011"),
    "s015": ("Samsung Galaxy S24", 3, "c012"), "s016": ("Samsung Galaxy S24", 3, "c013s"),
}
CITIES = {"c001": "Paris", "c004": "Paris", "c009": "Paris", "c002": "Lyon", "c007": "Lyon",
          "c003": "Marseille", "c011": "Marseille", "c005": "Toulouse", "c012": "Toulouse",
          "c013": "Toulouse", "c006": "Nice", "c008": "Strasbourg", "c010": "Bordeaux"}


def sale_rows(n: int):
    start = datetime.date(2024, 1, 15)
    rows = []
    for i, (sid, (product, qty, cust)) in enumerate(sorted(SALES.items())[:n]):
        date = "2024-02-29" if sid == "s016" else str(start + datetime.timedelta(days=i))
        rows.append((f"d{sid}", sid, product, qty, PRICES[product], date, cust))
    return rows


def customer_rows(n: int):
    return [(f"k{cid}", cid, f"Name {cid}", f"{cid}@example.com", CITIES[cid], 25 + i)
            for i, cid in enumerate(sorted(CITIES)[:n])]


@pytest.fixture(scope="module")
def json_set(spark):
    return (spark.createDataFrame(sale_rows(16), SALE_DOCS),
            spark.createDataFrame(customer_rows(13), CUSTOMER_DOCS))


def rounded(rows, key, *cols):
    return {r[key]: tuple(round(r[c], 2) if isinstance(r[c], float) else r[c] for c in cols)
            for r in rows}


def test_product_report(json_set):
    sales, _ = json_set
    got = rounded(agg.product_report(sales, agg.RAW).collect(), "product",
                  "total_sales", "total_quantity", "avg_price", "total_revenue")
    assert got == {"Samsung Galaxy S24": (4, 9, 899.99, 8099.91),
                   "Laptop Dell XPS": (3, 4, 1299.99, 5199.96),
                   "MacBook Pro": (2, 2, 2299.99, 4599.98), "iPhone 15": (3, 4, 999.99, 3999.96),
                   "iPad Air": (2, 4, 649.99, 2599.96), "AirPods Pro": (2, 6, 279.99, 1679.94)}


def test_city_report(json_set):
    sales, customers = json_set
    got = rounded(agg.city_report(sales, customers, agg.RAW).collect(), "city",
                  "total_transactions", "city_revenue", "unique_customers")
    assert got == {"Paris": (4, 6459.95, 3), "Toulouse": (2, 4649.94, 2),
                   "Marseille": (3, 4499.96, 2), "Lyon": (3, 4449.95, 2), "Nice": (1, 1299.99, 1),
                   "Bordeaux": (1, 1119.96, 1), "Strasbourg": (1, 999.99, 1)}


def test_customer_report(json_set):
    sales, _ = json_set
    got = rounded(agg.customer_report(sales, agg.RAW).collect(), "customer_id",
                  "purchase_count", "customer_total")
    assert got == {"c003": (2, 3499.97), "c012": (1, 2699.97), "c013s": (1, 2699.97),
                   "c002": (2, 2649.97), "c004": (1, 2299.99), "c009": (1, 2299.99),
                   "c005": (1, 1949.97), "c001": (2, 1859.97), "c007": (1, 1799.98),
                   "c006": (1, 1299.99), "c010": (1, 1119.96), "c008": (1, 999.99),
                   "c011": (1, 999.99)}


def test_clean_batch_on_the_csv_extract(spark, tmp_path):
    lines = [("/data/sales/sales.csv", "id,product,quantity,price,date,customer_id")]
    lines += [("/data/sales/sales.csv", ",".join(str(v) for v in r[1:])) for r in sale_rows(15)]
    lines += [("/data/customers/customers.csv", "id,name,email,city,age")]
    lines += [("/data/customers/customers.csv", ",".join(str(v) for v in r[1:]))
              for r in customer_rows(12)]
    landed = spark.createDataFrame(lines, "file_name string, line string")
    out = run_clean_batch(landed, str(tmp_path / "clean")).collect()
    products = {r["name"]: (r["row_count"], r["quantity"], round(r["revenue"], 2))
                for r in out if r["report"] == "product-analysis"}
    assert products["Samsung Galaxy S24"] == (3, 6, 5399.94)
    top = [r["name"] for r in out if r["report"] == "top-customers"]
    assert sorted(top) == sorted(["c003", "c012", "c002", "c004", "c009", "c005", "c001", "c007",
                                  "c006", "c010"])
    cities = {r["name"]: round(r["revenue"], 2) for r in out if r["report"] == "city-revenue"}
    assert cities["Paris"] == 6459.95 and cities["Toulouse"] == 4649.94

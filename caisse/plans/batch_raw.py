"""The collection batch job (the ``raw`` profile), staging, exports and the
full refresh that chains loading, staging and both batch jobs.

Every write becomes visible only when it is complete (see
:mod:`caisse.sources.store`): a failed job leaves the previous outputs
served and no partial report visible.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from caisse.functions.numbers import plain_number_text
from caisse.operators import aggregates as agg
from caisse.plans import collection_reports as _reports
from caisse.plans.batch_clean import run_clean_batch, valid_inputs
from caisse.plans.loading import load_seed_collections, typed_collection
from caisse.schemas import (
    CITY_REPORT_WITH_BUYERS,
    CUSTOMER_FIELDS,
    CUSTOMER_REPORT,
    CUSTOMERS,
    PRODUCT_REPORT,
    SALE_DOCS,
    SALE_FIELDS,
    SALES,
)
from caisse.session import new_work_dir
from caisse.sources.landed import CUSTOMERS_PREFIX, SALES_PREFIX
from caisse.sources.layout import (
    REPORT_FOLDERS,
    collection_job_folder,
    validated_job_folder,
    validated_name,
)
from caisse.sources.sinks import read_array_lines, read_quoted_csv, save_quoted_csv, write_quoted_csv
from caisse.sources.store import ReportArea, VersionedFolder, collection
from caisse.sources.tables import customer_docs, read_table, sale_docs


RAW_OUTPUTS = {"product-analysis": PRODUCT_REPORT, "city-analysis": CITY_REPORT_WITH_BUYERS,
               "customer-analysis": CUSTOMER_REPORT}


def _folder(spark: SparkSession, root: str, *parts: str) -> VersionedFolder:
    return VersionedFolder(spark, "/".join([root.rstrip("/"), *parts]))


# ------------------------------------------------------------ report as CSV

def report_csv_roundtrip(spark: SparkSession, tables_dir: str,
                         out_root: str | None = None) -> DataFrame:
    """Write the raw product report as header CSV and read it back."""
    root = out_root or new_work_dir(spark, "report-csv")
    with ReportArea(spark, root).new_set() as target:
        path = f"{target}/{collection_job_folder('product-analysis')}"
        save_quoted_csv(agg.product_report(sale_docs(spark, tables_dir), agg.RAW), path)
    return read_quoted_csv(spark, path, PRODUCT_REPORT)


def store_report_collection(spark: SparkSession, tables_dir: str,
                            out_root: str | None = None) -> DataFrame:
    """Store the raw city report as collection 'city_analysis' (replacing
    its contents in one commit) and read the collection back."""
    root = out_root or new_work_dir(spark, "store-report")
    report = agg.city_report(sale_docs(spark, tables_dir), customer_docs(spark, tables_dir), agg.RAW)
    target = collection(spark, root, "city_analysis")
    target.replace(report)
    return target.read()


# ------------------------------------------------------------------ staging

def as_plain_text(df: DataFrame) -> DataFrame:
    """Numbers as plain decimal text (never 1.0E7), text as it is."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, IntegerType, LongType)):
            cols.append(plain_number_text(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def stage_csv(df: DataFrame, folder: VersionedFolder) -> str:
    """Stage rows as header CSV, quoting values that need it."""
    return write_quoted_csv(as_plain_text(df), folder)


def stage_collections(sales: DataFrame, customers: DataFrame, root: str) -> dict[str, VersionedFolder]:
    """Stage sales and customers (document ids dropped) under
    ``<root>/data/sales`` and ``<root>/data/customers``."""
    spark = sales.sparkSession
    folders = {"sales": _folder(spark, root, "data", "sales"),
               "customers": _folder(spark, root, "data", "customers")}
    stage_csv(sales.select(*SALES.fieldNames()), folders["sales"])
    stage_csv(customers.select(*CUSTOMERS.fieldNames()), folders["customers"])
    return folders


def stage_tables_csv(spark: SparkSession, tables_dir: str,
                     out_root: str | None = None) -> DataFrame:
    """Stage both collections as header CSV; returns the staged sales read back."""
    root = out_root or new_work_dir(spark, "stage")
    folders = stage_collections(sale_docs(spark, tables_dir), customer_docs(spark, tables_dir), root)
    return read_quoted_csv(spark, folders["sales"].current_paths(), SALES)


# ------------------------------------------------------------------- export

def json_array_lines(docs: DataFrame, brackets: bool = True) -> DataFrame:
    """Per partition, the documents as the lines of one JSON array:
    '[' before the first, ',' before the others and a closing ']'.
    Without ``brackets`` the lines are a part of an array.

    Each document is encoded by ``to_json`` in the JVM; the framing is one
    Arrow string concatenation per batch (``mapInArrow``), so a partition
    streams through without being held whole.
    """
    import pyarrow as pa

    def frame(batches):
        import pyarrow.compute as pc

        first = True
        for batch in batches:
            if batch.num_rows == 0:
                continue
            prefix = [","] * batch.num_rows
            if first:
                prefix[0] = "[" if brackets else ""
                first = False
            lines = pc.binary_join_element_wise(pa.array(prefix), batch.column(0), "")
            yield pa.RecordBatch.from_arrays([lines], names=["value"])
        if brackets and not first:
            yield pa.RecordBatch.from_arrays([pa.array(["]"])], names=["value"])

    encoded = docs.select(F.to_json(F.struct(*docs.columns)).alias("json"))
    return encoded.mapInArrow(frame, "value string")


def export_json_arrays(docs: DataFrame, folder: VersionedFolder) -> str:
    """Write the documents as JSON-array text files, one array per file;
    fail when no file was written, every file is empty or documents are missing."""
    # a limit on the records of a file would cut an array in two
    version = folder.replace(json_array_lines(docs), "text", maxRecordsPerFile=0)
    files = folder.files(version)
    if not files or all(size == 0 for _, size in files):
        raise RuntimeError(f"export to {version} produced no data")
    exported = docs.sparkSession.read.text(version).where(~F.col("value").isin("]", "")).count()
    if exported != docs.count():
        raise RuntimeError(f"export to {version} holds {exported} documents, not all")
    return version


def export_collection_json(spark: SparkSession, tables_dir: str,
                           out_root: str | None = None) -> DataFrame:
    """Export the sales collection as JSON arrays and read the files back."""
    root = out_root or new_work_dir(spark, "export")
    folder = _folder(spark, root, "data", "sales-json")
    version = export_json_arrays(sale_docs(spark, tables_dir), folder)
    return read_array_lines(spark, version, SALE_DOCS)


# ---------------------------------------------------------- collection job

def stack_raw_reports(product: DataFrame, city: DataFrame, customer: DataFrame) -> DataFrame:
    """The three collection reports in one table: report, name, row_count,
    quantity, avg_price, revenue, unique_customers."""
    nl, nd = F.lit(None).cast("bigint"), F.lit(None).cast("double")
    return (product.select(F.lit("product-analysis").alias("report"), F.col("product").alias("name"),
                           F.col("total_sales").alias("row_count"),
                           F.col("total_quantity").alias("quantity"), "avg_price",
                           F.col("total_revenue").alias("revenue"), nl.alias("unique_customers"))
            .unionByName(city.select(F.lit("city-analysis").alias("report"), F.col("city").alias("name"),
                                     F.col("total_transactions").alias("row_count"),
                                     nl.alias("quantity"), nd.alias("avg_price"),
                                     F.col("city_revenue").alias("revenue"), "unique_customers"))
            .unionByName(customer.select(F.lit("customer-analysis").alias("report"),
                                         F.col("customer_id").alias("name"),
                                         F.col("purchase_count").alias("row_count"),
                                         nl.alias("quantity"), nd.alias("avg_price"),
                                         F.col("customer_total").alias("revenue"),
                                         nl.alias("unique_customers"))))


def run_raw_batch(sales: DataFrame, customers: DataFrame, root: str) -> DataFrame:
    """Run the collection batch job: three unvalidated reports, each by
    revenue, published together as header CSV in the ``spark-output`` folders,
    and the product report stored as collection 'product_analysis'. Sales are
    read once for products and once for customers; the city report is built
    from the customer report. Any read or write error leaves the earlier
    reports in place and propagates. Returns the published reports stacked."""
    spark = sales.sparkSession
    with ReportArea(spark, root).new_set() as target:
        def stored(name: str, report: DataFrame, revenue: str) -> DataFrame:
            path = f"{target}/{collection_job_folder(name)}"
            save_quoted_csv(report.orderBy(F.desc_nulls_last(revenue)), path)
            return read_quoted_csv(spark, path, RAW_OUTPUTS[name])

        product = stored("product-analysis", agg.product_report(sales, agg.RAW), "total_revenue")
        customer = stored("customer-analysis", agg.customer_report(sales, agg.RAW), "customer_total")
        spend = customer.select("customer_id", F.col("purchase_count").alias("_n"),
                                F.col("customer_total").alias("_amt"))
        city = stored("city-analysis", agg.totals_by_city(spend, customers), "city_revenue")
    collection(spark, root, "product_analysis").replace(product)
    return stack_raw_reports(product, city, customer)


def raw_batch_reports(spark: SparkSession, tables_dir: str,
                      out_root: str | None = None) -> DataFrame:
    """The collection batch job over sale_docs and customer_docs."""
    root = out_root or new_work_dir(spark, "raw-batch")
    return run_raw_batch(sale_docs(spark, tables_dir), customer_docs(spark, tables_dir), root)


# ------------------------------------------------------------- full refresh

def staged_lines(folder: VersionedFolder, prefix: str) -> DataFrame:
    """Staged CSV files as landed lines: file_name under ``prefix``, line."""
    spark = folder.spark
    text = spark.read.option("lineSep", "\n").text(folder.current_paths())
    return text.select(F.concat(F.lit(prefix), F.col("_metadata.file_name")).alias("file_name"),
                       F.col("value").alias("line"))


def run_full_refresh(seeds: DataFrame, root: str) -> DataFrame:
    """Load the seeds, stage the collections, run both batch jobs and
    report the data rows each output holds; fail if any output is empty. Only a
    city report may be, where no sale of its job matches a customer."""
    spark = seeds.sparkSession
    load_seed_collections(seeds, root)
    sales_docs = collection(spark, root, "sales").read()
    customers_docs = collection(spark, root, "customers").read()
    sales = typed_collection(sales_docs, SALE_FIELDS)
    customers = typed_collection(customers_docs, CUSTOMER_FIELDS)
    staged = stage_collections(sales, customers, root)
    landed = staged_lines(staged["sales"], SALES_PREFIX).unionByName(
        staged_lines(staged["customers"], CUSTOMERS_PREFIX))
    run_clean_batch(landed, root)
    run_raw_batch(sales, customers, root)

    def count_of(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("rows"))

    def committed(folder: str) -> str:
        path = ReportArea(spark, root).current(folder)
        if not path:
            raise RuntimeError(f"full refresh output {folder} is missing")
        return path

    outputs = [
        count_of("sales", sales_docs), count_of("customers", customers_docs),
        count_of("staged_sales", read_quoted_csv(spark, staged["sales"].current_paths(), SALES)),
        count_of("staged_customers",
                 read_quoted_csv(spark, staged["customers"].current_paths(), CUSTOMERS)),
    ]
    for name in REPORT_FOLDERS:
        lines = spark.read.option("lineSep", "\n").text(committed(validated_job_folder(name)))
        outputs.append(count_of(f"pig/{validated_name(name)}", lines))
    for name, schema in RAW_OUTPUTS.items():
        path = committed(collection_job_folder(name))
        outputs.append(count_of(f"spark/{name}", read_quoted_csv(spark, path, schema)))
    outputs.append(count_of("product_analysis", collection(spark, root, "product_analysis").read()))
    result = outputs[0]
    for part in outputs[1:]:
        result = result.unionByName(part)
    rows = result.collect()

    def rightly_empty(dataset: str) -> bool:
        jobs = {"pig/city-revenue": lambda: valid_inputs(landed), "spark/city-analysis": lambda: (sales, customers)}
        if dataset not in jobs:
            return False
        bought, known = jobs[dataset]()
        return bought.join(known, bought["customer_id"] == known["id"], "left_semi").isEmpty()

    empty = [r["dataset"] for r in rows if r["rows"] == 0 and not rightly_empty(r["dataset"])]
    if empty:
        raise RuntimeError(f"full refresh outputs without data rows: {empty}")
    return spark.createDataFrame([(r["dataset"], r["rows"]) for r in rows],
                                 "dataset string, rows bigint")


def full_refresh_run(spark: SparkSession, tables_dir: str,
                     out_root: str | None = None) -> DataFrame:
    """Entry point of the whole pipeline over the seed files."""
    root = out_root or new_work_dir(spark, "full-refresh")
    return run_full_refresh(read_table(spark, tables_dir, "seed_json"), root)



# The same results in SQL over the raw tables (DuckDB dialect), for tests.

REPORT_CSV_ROUNDTRIP_SQL = _reports.PRODUCT_REVENUE_RAW_SQL
STORE_REPORT_COLLECTION_SQL = _reports.CITY_REVENUE_RAW_SQL
EXPORT_COLLECTION_JSON_SQL = "SELECT _id, id, product, quantity, price, date, customer_id FROM sale_docs"
STAGE_TABLES_CSV_SQL = "SELECT id, product, quantity, price, date, customer_id FROM sale_docs"
RAW_BATCH_REPORTS_SQL = f"""
SELECT 'product-analysis' AS report, product AS name, total_sales AS row_count,
       total_quantity AS quantity, avg_price, total_revenue AS revenue,
       CAST(NULL AS BIGINT) AS unique_customers
FROM ({_reports.PRODUCT_REVENUE_RAW_SQL})
UNION ALL
SELECT 'city-analysis', city, total_transactions, NULL, NULL, city_revenue, unique_customers
FROM ({_reports.CITY_REVENUE_RAW_SQL})
UNION ALL
SELECT 'customer-analysis', customer_id, purchase_count, NULL, NULL, customer_total, NULL
FROM ({_reports.CUSTOMER_SPEND_SQL})
"""

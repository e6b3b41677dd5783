"""The collection job's reports as they stood at the end of each month.

A document counts from the month in which it arrived, which the first 8 hex
digits of its id tell (seconds since 1970, UTC); one without such digits counts
from the start. The reports of a month are the totals of the month before plus
what arrived since, so a run reads only the sales of the newest stored month and
later ones, and adds their months beside the earlier ones.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caisse.operators.amounts import line_total
from caisse.operators.components import stored
from caisse.session import new_work_dir
from caisse.sources.store import ReportArea
from caisse.sources.tables import customer_docs, sale_docs

# a stored row keeps the sum and number of prices, from which later months go on
TOTALS = ("row_count", "quantity", "price_sum", "priced", "revenue", "unique_customers")
STORED = ("month string, report string, name string, row_count bigint, quantity bigint, price_sum double, "
          "priced bigint, revenue double, unique_customers bigint")
FROM_THE_START = ""


def arrival_month(doc_id: Column) -> Column:
    """The month (yyyy-MM, UTC) in which a document arrived; empty text without a time in its id."""
    days = F.floor(F.conv(F.substring(doc_id, 1, 8), 16, 10).cast("bigint") / 86400).cast("int")
    month = F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days), "yyyy-MM")
    return F.when(doc_id.rlike("^[0-9A-Fa-f]{8}"), month).otherwise(FROM_THE_START)


def arrived_after(docs: DataFrame, month: str | None) -> DataFrame:
    """The documents that arrived after a month's end (None: all), with their arrival month.

    The plain comparison of ids is pushed into the scan, which skips files of
    older documents. Its bound is in capitals, which sort before small letters,
    so it keeps every later id in either spelling.
    """
    dated = docs.withColumn("month", arrival_month(F.col("_id")))
    if month is None:
        return dated
    year, number = map(int, month.split("-"))
    following = datetime(year + number // 12, number % 12 + 1, 1, tzinfo=UTC)
    return dated.where((F.col("_id") >= f"{int(following.timestamp()):08X}") & (F.col("month") > month))


def _changes(report: str, name: str, frame: DataFrame, **totals: Column) -> DataFrame:
    """What a month adds to each name of a report; totals that the report lacks are null."""
    sums = frame.groupBy(F.col(name).alias("name"), "month").agg(*[c.alias(k) for k, c in totals.items()])
    return (sums.withColumns({"report": F.lit(report), **{k: F.lit(None) for k in TOTALS if k not in totals}})
            .to(StructType.fromDDL(STORED)))


def city_changes(spend: DataFrame, customers: DataFrame) -> DataFrame:
    """What each month adds to the cities' totals.

    Sales of a buyer count in a city once both they and the customer document
    are there: from the later of the two months. Both sides are folded before
    the join, to a row per buyer and month. A buyer is new in a city in the
    first month that has such a pair.
    """
    known = (customers.where(F.col("id").isNotNull()).groupBy("id", "city", F.col("month").alias("known"))
             .agg(F.count(F.lit(1)).alias("copies")))
    pairs = (spend.join(known, spend["name"] == known["id"])
             .withColumn("month", F.greatest("month", "known"))
             .groupBy("city", "id", "month")
             .agg(F.sum(F.col("row_count") * F.col("copies")).alias("row_count"),
                  F.sum(F.col("revenue") * F.col("copies")).alias("revenue")))
    first = F.min("month").over(Window.partitionBy("city", "id"))
    return _changes("city-analysis", "city", pairs.withColumn("is_new", (F.col("month") == first).cast("bigint")),
                    row_count=F.sum("row_count"), revenue=F.sum("revenue"), unique_customers=F.sum("is_new"))


def month_ends(changes: DataFrame, months: list[str]) -> DataFrame:
    """Running totals of every report and name at the end of each of ``months``
    from the first in which the name occurs. A name has at most one row a month,
    so the windows stay small."""
    so_far = Window.partitionBy("report", "name").orderBy("month")
    totals = changes.select("report", "name", "month", F.lead("month").over(so_far).alias("until"),
                            *[F.sum(c).over(so_far).alias(c) for c in TOTALS])
    holds = F.filter(F.array(*map(F.lit, months)),
                     lambda m: (m >= F.col("month")) & (F.col("until").isNull() | (m < F.col("until"))))
    return totals.withColumn("month", F.explode(holds)).select("month", "report", "name", *TOTALS)


def _read(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(*paths) if paths else spark.createDataFrame([], STORED)


def add_to_history(sales: DataFrame, customers: DataFrame, root: str) -> DataFrame:
    """Bring the history under ``root`` up to date and return it whole: month,
    report, name and the columns of the collection job's stacked reports.

    Both inputs are the whole collections. The newest stored month may have
    been incomplete, so it is built again from the month before it; earlier
    ones stay as they are. Without new documents nothing is written. All months
    of a run appear together, or none if it fails. Documents without a time in
    their id are read as long as fewer than two months are stored; to count
    later ones, start a new history. Without dated sales the history is empty.
    """
    spark = sales.sparkSession
    area = ReportArea(spark, root, "history")
    kept = {folder.removeprefix("part="): path for folder, path in area.parts("months").items()}
    newest = max(kept, default=FROM_THE_START)
    before = max((m for m in kept if m < newest), default=None)
    recent = arrived_after(sales, before)
    arrived = dict(recent.where((F.col("month") >= newest) & (F.col("month") != FROM_THE_START))
                   .groupBy("month").count().collect())
    known = customers.withColumn("month", arrival_month(F.col("_id")))
    last = max(arrived, default=newest)
    inputs = (last, arrived.get(last, 0), known.where(F.col("month") <= last).count())
    done = area.current("inputs")
    if arrived and not (done and tuple(spark.read.parquet(done).first()) == inputs):
        earlier = _read(spark, *[kept[before]] if before else [])
        amounts = recent.withColumn("amount", line_total())
        count, revenue = F.count(F.lit(1)), F.sum("amount")
        spend = stored(spark, _changes("customer-analysis", "customer_id", amounts, row_count=count, revenue=revenue)
                       .unionByName(earlier.where("report = 'customer-analysis'")), "spend-by-month")
        products = _changes("product-analysis", "product", amounts, row_count=count, quantity=F.sum("quantity"),
                            price_sum=F.sum("price"), priced=F.count("price"), revenue=revenue)
        changes = (products.unionByName(earlier.where("report = 'product-analysis'"))
                   .unionByName(spend).unionByName(city_changes(spend, known)))
        with area.new_set() as target:
            (month_ends(changes, sorted(arrived)).withColumn("part", F.col("month")).hint("rebalance", "part")
             .write.partitionBy("part").parquet(f"{target}/months"))
            spark.createDataFrame([inputs], "month string, sales bigint, customers bigint").write.parquet(f"{target}/inputs")
    return _read(spark, *area.parts("months").values()).select(
        "month", "report", "name", "row_count", "quantity", F.try_divide("price_sum", "priced").alias("avg_price"),
        "revenue", "unique_customers")


def report_history(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The three reports at the end of every month in which sales arrived."""
    root = out_root or new_work_dir(spark, "report-history")
    return add_to_history(sale_docs(spark, tables_dir), customer_docs(spark, tables_dir), root)


_ARRIVAL_SQL = """CASE WHEN regexp_matches(_id, '^[0-9A-Fa-f]{8}')
  THEN strftime(make_timestamp(CAST('0x' || substr(_id, 1, 8) AS BIGINT) * 1000000), '%Y-%m') ELSE '' END"""

REPORT_HISTORY_SQL = f"""
WITH s AS (SELECT *, CAST(quantity AS DOUBLE) * price AS amount, {_ARRIVAL_SQL} AS arrived FROM sale_docs),
c AS (SELECT id, city, {_ARRIVAL_SQL} AS known FROM customer_docs),
m AS (SELECT DISTINCT arrived AS month FROM s WHERE arrived <> '')
SELECT month, 'product-analysis' AS report, product AS name, count(*) AS row_count, CAST(sum(quantity) AS BIGINT) AS quantity,
       avg(price) AS avg_price, sum(amount) AS revenue, CAST(NULL AS BIGINT) AS unique_customers
FROM m JOIN s ON arrived <= month GROUP BY month, product
UNION ALL
SELECT month, 'customer-analysis', customer_id, count(*), NULL, NULL, sum(amount), NULL
FROM m JOIN s ON arrived <= month GROUP BY month, customer_id
UNION ALL
SELECT month, 'city-analysis', city, count(*), NULL, NULL, sum(amount), count(DISTINCT customer_id)
FROM m JOIN s ON arrived <= month JOIN c ON customer_id = c.id AND known <= month GROUP BY month, city
"""

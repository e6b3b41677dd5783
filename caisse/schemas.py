"""Schemas of the input tables and of the reports.

Report columns and their order are fixed; every profile of a report keeps
the same names so downstream readers need not care which one wrote it.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


SALE_FIELDS = (("id", StringType()), ("product", StringType()), ("quantity", IntegerType()),
               ("price", DoubleType()), ("date", StringType()), ("customer_id", StringType()))
CUSTOMER_FIELDS = (("id", StringType()), ("name", StringType()), ("email", StringType()),
                   ("city", StringType()), ("age", IntegerType()))

SALES = _schema(*SALE_FIELDS)
CUSTOMERS = _schema(*CUSTOMER_FIELDS)
SALE_DOCS = _schema(("_id", StringType()), *SALE_FIELDS)
CUSTOMER_DOCS = _schema(("_id", StringType()), *CUSTOMER_FIELDS)

PRODUCT_REPORT = _schema(("product", StringType()), ("total_sales", LongType()),
                         ("total_quantity", LongType()), ("avg_price", DoubleType()),
                         ("total_revenue", DoubleType()))
CITY_REPORT = _schema(("city", StringType()), ("total_transactions", LongType()),
                      ("city_revenue", DoubleType()))
CITY_REPORT_WITH_BUYERS = _schema(*[(f.name, f.dataType) for f in CITY_REPORT.fields],
                                  ("unique_customers", LongType()))
CUSTOMER_REPORT = _schema(("customer_id", StringType()), ("purchase_count", LongType()),
                          ("customer_total", DoubleType()))

# Stacked form used when several reports travel in one table.
STACKED_REPORT = _schema(("report", StringType()), ("name", StringType()),
                         ("row_count", LongType()), ("quantity", LongType()),
                         ("avg_price", DoubleType()), ("revenue", DoubleType()),
                         ("unique_customers", LongType()))

STATUS = _schema(("pig_analysis_available", BooleanType()),
                 ("spark_analysis_available", BooleanType()),
                 ("raw_data_available", BooleanType()),
                 ("processed_data_available", BooleanType()),
                 ("hdfs_data_available", BooleanType()),
                 ("analysis_timestamp", StringType()))

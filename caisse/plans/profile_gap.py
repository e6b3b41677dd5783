"""Why the validated batch report shows less than the unvalidated one.

Both reports start from the same sales. The validated job leaves out sales that
break a rule, and it reads staged lines without regard to quotes, so that a
product name with a comma or a quote is misread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.operators.amounts import line_total
from caisse.operators.quality import sale_reject_reason, valid_sale
from caisse.plans.batch_raw import as_plain_text
from caisse.schemas import SALE_FIELDS, SALES
from caisse.sources.landed import typed_fields
from caisse.sources.sinks import QUOTED_CSV
from caisse.sources.tables import sale_docs


def sales_by_cause(sales: DataFrame) -> DataFrame:
    """Per product and cause: documents, and revenue as the unvalidated report sums it.

    The cause is the first rule that a sale breaks (price, quantity, product,
    customer_id), else ``staging`` if its staged line isn't read back as a valid
    sale of the same product, else ``none``. Each sale is written as its line and
    read again in place, so nothing is staged and no rows have to be matched.
    """
    sale = F.struct("product", line_total().alias("amount"), sale_reject_reason().alias("reason"))
    fields = as_plain_text(sales.select(*SALES.names, sale.alias("sale")))
    lines = fields.select("sale", F.to_csv(F.struct(*SALES.names), QUOTED_CSV).alias("line"))
    read = typed_fields(lines, SALE_FIELDS, origin="sale")
    same = valid_sale() & (F.col("product") == F.col("sale.product"))
    cause = F.coalesce("sale.reason", F.when(same, "none").otherwise("staging"))
    return (read.select("sale.product", "sale.amount", cause.alias("cause"))
            .groupBy("product", "cause").agg(F.count(F.lit(1)).alias("documents"), F.sum("amount").alias("revenue")))


def report_profile_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The causes over every sales document."""
    return sales_by_cause(sale_docs(spark, tables_dir))

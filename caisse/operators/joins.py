"""Joins of sales to customers.

Three join semantics appear in the reports:

* ``inner``: customer_id = id exactly; null keys never match; a sale whose id
  is held by k customer documents appears k times; orphans drop.
* ``null_safe``: as inner, but a null customer_id pairs with every customer
  whose id is null (the on-demand service's lookup followed by unwind).
* ``lookup``: every sale kept, with the sorted array of matching customer
  document ids attached (empty when none).

Aggregating reports never join row-level sales: they pre-aggregate sales per
customer_id first (map-side partial aggregation folds a hot customer into one
row per task), so the join shuffles one row per distinct customer id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

# A key holding at least this share of the left rows is hot. A hot key is
# cut into one salt bucket per this many of its rows (at least two), so the
# pieces stay about the same size however large the key grows.
HOT_SHARE = 0.01
ROWS_PER_BUCKET = 1_000_000
# Sales without a customer id all match the same customers, those without an
# id. One task makes about this many of these matches.
MATCHES_PER_TASK = 10_000_000


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> dict:
    """Values of ``key`` holding at least ``share`` of the rows, with their
    row counts (None stands for the null key). At most 1/share values
    qualify, so bringing them to the driver is bounded; the counting is a
    partial aggregation over the key column."""
    total = df.count()
    if total == 0:
        return {}
    rows = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= F.lit(share * total)).collect())
    return {r[0]: r["_n"] for r in rows}


def _buckets(col: Column, hot: dict, rows_per_bucket: int) -> Column:
    """Salt buckets of each row's key: 1 for cold keys."""
    sizes = {k: max(2, -(-n // rows_per_bucket)) for k, n in hot.items()}
    values = [(k, b) for k, b in sizes.items() if k is not None]
    out = F.lit(1)
    if values:
        lookup = F.create_map(*[F.lit(x) for pair in values for x in pair])
        out = F.coalesce(F.element_at(lookup, col), F.lit(1))
    if None in sizes:
        out = F.when(col.isNull(), F.lit(sizes[None])).otherwise(out)
    return out


_UNITS = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}


def broadcast_limit(spark) -> int:
    """The session's broadcast size limit in bytes (-1 when switched off)."""
    text = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760b")).strip().lower()
    digits = text.rstrip("kmgb")
    return int(float(digits) * _UNITS.get(text[len(digits):] or "b", 1))


def estimated_size(df: DataFrame) -> int:
    """Catalyst's size estimate of a plan, in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is provably small enough to broadcast: its estimated
    size is within the session's broadcast limit."""
    limit = broadcast_limit(df.sparkSession)
    return limit >= 0 and estimated_size(df) <= limit


def salted_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                how: str = "inner", null_safe: bool = False, share: float = HOT_SHARE,
                rows_per_bucket: int = ROWS_PER_BUCKET, allow_broadcast: bool = True) -> DataFrame:
    """Equi-join that cuts hot keys into pieces of about ``rows_per_bucket``
    left rows.

    When the right side's estimated size is within the broadcast limit it
    is broadcast instead, and no key can be hot.

    A left row with a hot key gets a salt from a hash of its own values,
    modulo its key's bucket count; the right rows of that key are repeated
    once per bucket, every other row keeps salt 0. The join on (key, salt)
    then pairs each left row with exactly the right rows it would pair with
    unsalted, so inner, left and anti results are unchanged, while a key
    holding a third of the left rows is spread over many tasks. The repeated
    right rows of a key number its buckets times its right rows, at most a
    1/rows_per_bucket share of that key's join output. Keys below ``share``
    that still outgrow a task are left to adaptive execution, which splits
    skewed sort-merge join partitions at run time.
    """
    key_match = (left[left_key].eqNullSafe(right[right_key]) if null_safe
                 else left[left_key] == right[right_key])
    if allow_broadcast and fits_broadcast(right):
        # A broadcast right side never shuffles the left one, so a hot key
        # costs nothing; the size check above is what makes this safe.
        return left.join(F.broadcast(right), key_match, how)
    hot = hot_keys(left, left_key, share)
    if not null_safe and None in hot and how == "inner":
        del hot[None]
    lk, rk = F.col(left_key), F.col(right_key)
    hashable = [F.col(f.name) for f in left.schema.fields
                if not isinstance(f.dataType, (VariantType, MapType))]
    left_buckets = _buckets(lk, hot, rows_per_bucket)
    salted_left = left.withColumn(
        "_salt", F.when(left_buckets > 1, F.pmod(F.xxhash64(*hashable), left_buckets))
        .otherwise(F.lit(0)).cast("int"))
    right_hot = {k: n for k, n in hot.items() if k is not None or null_safe}
    right_buckets = _buckets(rk, right_hot, rows_per_bucket)
    salted_right = right.withColumn(
        "_salt_r", F.explode(F.sequence(F.lit(0), (right_buckets - 1).cast("int"))))
    key_match = (salted_left[left_key].eqNullSafe(salted_right[right_key]) if null_safe
                 else salted_left[left_key] == salted_right[right_key])
    cond = key_match & (salted_left["_salt"] == salted_right["_salt_r"])
    joined = salted_left.join(salted_right, cond, how)
    drop = ["_salt"] if how in ("left_anti", "left_semi") else ["_salt", "_salt_r"]
    return joined.drop(*drop)


def customer_keys(customers: DataFrame, *cols: str) -> DataFrame:
    """Customers reduced to the join key (renamed ``cust_id``) and ``cols``."""
    return customers.select(F.col("id").alias("cust_id"), *cols)


def join_to_customers(left: DataFrame, customers: DataFrame, *cols: str,
                      null_safe: bool = False, key: str = "customer_id") -> DataFrame:
    """Inner join ``left`` (keyed by ``key``) to customers on id.

    With ``null_safe`` a null key matches customers whose id is null.
    The customer's ``cols`` are added to the left rows.
    """
    right = customer_keys(customers, *cols)
    cond = (left[key].eqNullSafe(right["cust_id"]) if null_safe
            else left[key] == right["cust_id"])
    return left.join(right, cond, "inner").drop("cust_id")


def _tasks_without_id(sales: DataFrame, customers: DataFrame) -> int:
    """The tasks that matching all of ``sales`` with all of ``customers`` is worth."""
    return max(1, -(-sales.count() * customers.count() // MATCHES_PER_TASK))


def _pairs_without_id(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Every sale without a customer_id with every customer without an id.

    The pairs number the product of both sides, far more than their bytes
    tell, so the sales are dealt over tasks by the number of pairs and the
    customers are repeated for each task.
    """
    s, c = sales.where("customer_id is null"), customers.where("cust_id is null")
    tasks = _tasks_without_id(s, c)
    s = s.withColumn("_task", F.pmod(F.xxhash64("sale_doc_id"), F.lit(tasks)).cast("int")).repartition(tasks, "_task")
    c = c.withColumn("_of_task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1)))).repartition(tasks, "_of_task")
    return s.join(c.hint("merge"), s["_task"] == c["_of_task"])


def sales_customer_pairs(sales: DataFrame, customers: DataFrame,
                         null_safe: bool = False) -> DataFrame:
    """Row-level pairs of sales and customer documents.

    Output: sale_doc_id, customer_doc_id, sale_id, customer_id, city.
    Hot customer ids are salted (see :func:`salted_join`), so one customer
    holding a large share of the sales is spread over many tasks; so are the
    pairs without an id that ``null_safe`` adds.
    """
    s = sales.select(F.col("_id").alias("sale_doc_id"), F.col("id").alias("sale_id"),
                     "customer_id")
    c = customers.select(F.col("_id").alias("customer_doc_id"),
                         F.col("id").alias("cust_id"), "city")
    columns = ("sale_doc_id", "customer_doc_id", "sale_id", "customer_id", "city")
    pairs = salted_join(s, c, "customer_id", "cust_id").select(*columns)
    return pairs.unionByName(_pairs_without_id(s, c).select(*columns)) if null_safe else pairs


def lookup_customer_doc_ids(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Attach to each sale the sorted _ids of customers with its customer_id.

    Customers are first grouped by id (one small array per id), then
    left-joined. A null customer_id matches all customers with a null id:
    that one long array goes to the sales without a customer_id, which stay
    apart from the others, so that a columnar file holds each of its ids once
    in a dictionary and not once per sale.
    Output: sale_doc_id, customer_id, customer_doc_ids, matches.
    """
    doc_ids = F.array_sort(F.collect_list("_id")).alias("doc_ids")
    by_id = customers.where("id is not null").groupBy(F.col("id").alias("cust_id")).agg(doc_ids)
    s = sales.select(F.col("_id").alias("sale_doc_id"), "customer_id")
    with_id = salted_join(s.where("customer_id is not null"), by_id, "customer_id", "cust_id", "left")
    no_id, nobody = s.where("customer_id is null"), customers.where("id is null")
    no_id = no_id.repartition(_tasks_without_id(no_id, nobody), "sale_doc_id").crossJoin(F.broadcast(nobody.agg(doc_ids)))
    ids = F.coalesce(F.col("doc_ids"), F.array().cast("array<string>"))
    return with_id.drop("cust_id").unionByName(no_id).select(
        "sale_doc_id", "customer_id", ids.alias("customer_doc_ids"), F.size(ids).alias("matches"))


def orphans(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales whose customer_id is null or equal to no customer id (anti join
    against the distinct customer ids, so duplicates do not widen the build side)."""
    ids = customers.where(F.col("id").isNotNull()).select(F.col("id").alias("cust_id")).distinct()
    return salted_join(sales, ids, "customer_id", "cust_id", "left_anti")

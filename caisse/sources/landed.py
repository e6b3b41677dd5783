"""Landed CSV lines typed by position, as the validated batch job loads them.

The landed table holds one row per text line (``file_name``, ``line``). A
line splits on every comma, with no quoting; fields map by position; a
missing or empty field is null and extra fields are ignored. Text fields
keep their exact bytes (a trailing carriage return included). Number fields
ignore surrounding white space and control characters and accept decimal
or exponent form, NaN and Infinity; int fields truncate toward zero and are
null beyond the int range; any other text is null. Header, blank and
repeated lines are typed like any other line.

The whole step is a projection, so it runs fused into the scan's
whole-stage code and splits like the table does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from caisse.functions.numbers import parse_double, strip_noise, truncate_to_int
from caisse.schemas import CUSTOMER_FIELDS, SALE_FIELDS

SALES_PREFIX = "/data/sales/"
CUSTOMERS_PREFIX = "/data/customers/"


def typed_fields(lines: DataFrame, fields, keep_line: bool = False, origin: str = "file_name") -> DataFrame:
    """Split ``line`` on commas and type the fields by position. Column
    ``origin``, which tells where a line comes from, is kept before them.

    Each step is its own projection (split, trim, parse, truncate), so no
    step's expression is repeated inside the next one: Catalyst keeps
    projections apart when merging them would evaluate a non-trivial
    expression more than once, and the generated code stays small.
    """
    carry = [origin] + (["line"] if keep_line else [])
    parts = F.col("_parts")
    df = lines.select(*carry, F.split(F.col("line"), ",", -1).alias("_parts"))
    raw = {name: F.nullif(F.get(parts, i), F.lit("")) for i, (name, _) in enumerate(fields)}
    numeric = [name for name, kind in fields if isinstance(kind, (IntegerType, DoubleType))]
    df = df.select(*carry, *[(strip_noise(raw[name]) if name in numeric else raw[name]).alias(name)
                             for name, _ in fields])
    df = df.select(*carry, *[(parse_double(F.col(name), strip=False) if name in numeric
                              else F.col(name)).alias(name) for name, _ in fields])
    typed = [(truncate_to_int(F.col(name)) if isinstance(kind, IntegerType) else F.col(name)).alias(name)
             for name, kind in fields]
    row = F.struct(F.col(origin), *typed, *([F.col("line")] if keep_line else []))
    # The typed row leaves through a generator: a later filter on typed
    # fields (the validation rule) then stays above the parsing instead of
    # being pushed below it with every parse expression inlined per use.
    return df.select(F.inline(F.array(row)))


def landed_sales(landed: DataFrame, keep_line: bool = False) -> DataFrame:
    """Typed sales lines: file_name, id, product, quantity, price, date, customer_id."""
    rows = landed.where(F.col("file_name").startswith(SALES_PREFIX))
    return typed_fields(rows, SALE_FIELDS, keep_line)


def landed_customers(landed: DataFrame, keep_line: bool = False) -> DataFrame:
    """Typed customer lines: file_name, id, name, email, city, age."""
    rows = landed.where(F.col("file_name").startswith(CUSTOMERS_PREFIX))
    return typed_fields(rows, CUSTOMER_FIELDS, keep_line)


# The same typing in SQL (DuckDB dialect), used by the test suite.
_SQL_TRIM = "regexp_replace({x}, '^[\\s\\x00-\\x1f\\x7f]+|[\\s\\x00-\\x1f\\x7f]+$', '', 'g')"
_SQL_DOUBLE = ("CASE WHEN regexp_full_match({t}, '[+-]?NaN') THEN CAST('NaN' AS DOUBLE) "
               "WHEN regexp_full_match({t}, '\\+?Infinity') THEN CAST('Infinity' AS DOUBLE) "
               "WHEN regexp_full_match({t}, '-Infinity') THEN CAST('-Infinity' AS DOUBLE) "
               "WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
               "THEN TRY_CAST({t} AS DOUBLE) END")
_SQL_INT = ("CASE WHEN isnan({d}) OR {d} <= -2147483649.0 OR {d} >= 2147483648.0 THEN NULL "
            "ELSE CAST(trunc({d}) AS INTEGER) END")


def _sql_double(x: str) -> str:
    return _SQL_DOUBLE.format(t=_SQL_TRIM.format(x=x))


def _sql_int(x: str) -> str:
    return _SQL_INT.format(d=f"({_sql_double(x)})")


def _field(i: int) -> str:
    return f"nullif(string_split(line, ',')[{i + 1}], '')"


def typed_sales_sql(keep_line: bool = False) -> str:
    line = ", line" if keep_line else ""
    return f"""
SELECT file_name, {_field(0)} AS id, {_field(1)} AS product, {_sql_int(_field(2))} AS quantity,
       {_sql_double(_field(3))} AS price, {_field(4)} AS date, {_field(5)} AS customer_id{line}
FROM landed_csv WHERE starts_with(file_name, '{SALES_PREFIX}')
"""


def typed_customers_sql(keep_line: bool = False) -> str:
    line = ", line" if keep_line else ""
    return f"""
SELECT file_name, {_field(0)} AS id, {_field(1)} AS name, {_field(2)} AS email,
       {_field(3)} AS city, {_sql_int(_field(4))} AS age{line}
FROM landed_csv WHERE starts_with(file_name, '{CUSTOMERS_PREFIX}')
"""


TYPED_CSV_SALES_SQL = typed_sales_sql()
TYPED_CSV_CUSTOMERS_SQL = typed_customers_sql()

"""JSON seed files: each holds one JSON array of sale or customer documents.

A body is parsed into the variants and texts of its elements after dropping a
leading byte-order mark. Parsing is JVM-side; elements come out with
``posexplode`` and their top-level fields with ``explode`` over a
``map<string, variant>`` view of the element, so no Python touches a row.

An object that repeats a field name is valid JSON; its last value counts.

A JSON array cannot be split, so one body is parsed by one task; scale comes
from having many seed files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALES_SEED = r"^/seed/sales-[^/]*\.json$"
CUSTOMERS_SEED = r"^/seed/customers-[^/]*\.json$"


def without_bom(body: Column | str = "body") -> Column:
    c = F.col(body) if isinstance(body, str) else body
    return F.when(F.startswith(c, F.lit("\ufeff")), F.substring(c, 2, 1 << 30)).otherwise(c)


def only_value(text: Column) -> Column:
    """The text of the one JSON value that ``text`` holds; null when it holds
    none, several or anything after the value."""
    inside = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    return F.when(F.size(inside) == 1, text)


def keep_last_of_repeated_fields(frame: DataFrame) -> DataFrame:
    """Let variants take objects that repeat a field name (a session setting)."""
    frame.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return frame


def parsed(seeds: DataFrame) -> DataFrame:
    """Add ``elements``: of bodies that are one JSON array, each element's
    variant (``el``) and text (``raw``); null for all other bodies.

    Every element becomes a variant of its own, so a body may be larger than one holds.
    """
    # in brackets, so that a body with anything after its array gives two values
    alone = F.concat(F.lit("["), without_bom(), F.lit("]"))
    read = keep_last_of_repeated_fields(seeds).withColumns({
        "variants": F.from_json(alone, "array<array<variant>>"), "texts": F.from_json(alone, "array<array<string>>")})
    pairs = F.arrays_zip(F.get("variants", 0).alias("el"), F.get("texts", 0).alias("raw"))
    return read.withColumn("elements", F.when(F.size("variants") == 1, pairs)).drop("variants", "texts")


def variant_kind(v: Column) -> Column:
    """The JSON kind of a variant value: string, integer (no fraction or
    exponent), fraction, boolean, object, array, or null for JSON null."""
    t = F.schema_of_variant(v)
    return (F.when(t == "STRING", F.lit("string"))
            .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
            .when(t.rlike(r"^DECIMAL\([0-9]+,0\)$"), F.lit("integer"))
            .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("fraction"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t.startswith("OBJECT"), F.lit("object"))
            .when(t.startswith("ARRAY"), F.lit("array")))


def body_problem(seeds: DataFrame) -> DataFrame:
    """Per seed file, why it yields no document (null when it yields some).

    Reasons, first match wins: empty (only white space), not_json,
    not_array, empty_array (no object element). Adds ``reason``.
    """
    objects = F.size(F.filter("elements", lambda e: F.schema_of_variant(e["el"]).startswith("OBJECT")))
    reason = (F.when(without_bom().rlike(r"^\s*$"), F.lit("empty"))
              .when(F.col("elements").isNull(), F.when(only_value(without_bom()).isNull(), F.lit("not_json")).otherwise("not_array"))
              .when(objects == 0, F.lit("empty_array")))
    return parsed(seeds).withColumn("reason", reason)


def array_elements(seeds: DataFrame) -> DataFrame:
    """One row per array element: file_name, position (0-based), el (the
    element as a variant) and raw (its JSON text as Jackson re-writes it,
    which keeps a number's fraction or exponent visible: 1.0 stays 1.0).

    Bodies that are empty, not JSON or not an array give no rows.
    """
    return (parsed(seeds)
            .select("file_name", F.posexplode("elements").alias("position", "item"))
            .select("file_name", F.col("position").cast("bigint").alias("position"),
                    F.col("item.el").alias("el"), F.col("item.raw").alias("raw")))


def refine_number_kind(kind: Column, raw_token: Column) -> Column:
    """The variant type forgets how a number was written (1.0 becomes an
    integral decimal); its raw token decides integer versus fraction."""
    return F.when((kind == "integer") & raw_token.rlike("[.eE]"), F.lit("fraction")).otherwise(kind)


def element_fields(el: Column) -> Column:
    """The element as map<string, variant>; null unless it is an object."""
    return F.try_variant_get(el, "$", "map<string,variant>")


def string_field(el: Column, name: str) -> Column:
    """A top-level field's value when it is a JSON string, else null."""
    value = F.try_variant_get(el, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING",
                  F.try_variant_get(value, "$", "string"))


def text_field(el: Column, name: str) -> Column:
    """A top-level field's value as text (numbers in their JSON form);
    null when missing or JSON null."""
    return F.try_variant_get(el, f"$.{name}", "string")


def documents(seeds: DataFrame, pattern: str) -> DataFrame:
    """Object elements of bodies whose file_name matches ``pattern``:
    file_name, position, el."""
    picked = seeds.where(F.col("file_name").rlike(pattern))
    return array_elements(picked).where(F.schema_of_variant("el").startswith("OBJECT"))

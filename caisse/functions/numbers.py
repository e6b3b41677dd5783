"""Number parsing, exact rounding and number formatting as Spark columns.

Everything here is a built-in column expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAN_PATTERN = r"^[+-]?NaN$"
# Everything parse_double accepts except a signed NaN, in one pattern.
ACCEPTED_PATTERN = r"^(NaN|[+-]?(Infinity|[0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?|\.[0-9]+([eE][+-]?[0-9]+)?))$"
# Leading or trailing white space, separators and control characters.
EDGE_NOISE = r"^[\s\p{Z}\p{Cc}]+|[\s\p{Z}\p{Cc}]+$"

INT_MIN_EXCLUSIVE = -2147483649.0
INT_MAX_EXCLUSIVE = 2147483648.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_noise(text: Column | str) -> Column:
    """Drop surrounding white space and control characters."""
    return F.regexp_replace(_col(text), EDGE_NOISE, "")


def parse_double(text: Column | str, strip: bool = True) -> Column:
    """Text to double: decimal or exponent form, NaN and Infinity; else null.

    One pattern test admits the accepted forms; Spark's own cast then reads
    them (it understands NaN and signed Infinity).
    """
    t = strip_noise(text) if strip else _col(text)
    return (F.when(t.rlike(ACCEPTED_PATTERN), t.try_cast("double"))
            .when(t.rlike(NAN_PATTERN), F.lit(float("nan"))))


def truncate_to_int(value: Column | str) -> Column:
    """Double to int, truncating toward zero; null for NaN or out of range."""
    v = _col(value)
    ok = ~F.isnan(v) & (v > F.lit(INT_MIN_EXCLUSIVE)) & (v < F.lit(INT_MAX_EXCLUSIVE))
    return F.when(ok, v.cast("int"))


def truncate_to_long(value: Column | str) -> Column:
    """Double to bigint, truncating toward zero; null for NaN or infinity."""
    v = _col(value)
    ok = ~F.isnan(v) & (F.abs(v) < F.lit(9.2e18))
    return F.when(ok, v.cast("bigint"))


def parse_int(text: Column | str) -> Column:
    """Text to int through double, so '2.7' gives 2 and '1e3' gives 1000."""
    return truncate_to_int(parse_double(text))


def is_finite(value: Column | str) -> Column:
    v = _col(value)
    return ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def round_half_even(value: Column | str, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, ties to even, judged on the
    exact binary value (2.675 is stored below the midpoint, so gives 2.67).

    ``format_number`` formats through java.text.DecimalFormat, which rounds
    half-even on the exact binary expansion; the grouping commas are dropped
    and the text read back. NaN and infinities pass through unchanged.
    """
    v = _col(value)
    text = F.regexp_replace(F.format_number(v, places), ",", "")
    return F.when(is_finite(v), text.cast("double")).otherwise(v)


def fixed_decimals(value: Column | str, places: int = 2) -> Column:
    """Text with exactly ``places`` decimals, a dot and no grouping."""
    v = _col(value)
    text = F.regexp_replace(F.format_number(v, places), ",", "")
    return (F.when(F.isnan(v), F.lit("NaN"))
            .when(v == F.lit(float("inf")), F.lit("Infinity"))
            .when(v == F.lit(float("-inf")), F.lit("-Infinity"))
            .otherwise(text))


def euro_text(value: Column | str) -> Column:
    """Money as shown on the dashboard: two decimals and a trailing euro sign."""
    v = _col(value)
    return F.when(v.isNotNull(), F.concat(fixed_decimals(v, 2), F.lit("€")))


def plain_number_text(value: Column | str) -> Column:
    """A number as plain decimal text (no exponent), with the digits of its
    shortest exact form: 12345678.9 rather than 1.23456789E7, 0.00000008
    rather than 8.0E-8. Trailing fraction zeros and a bare dot are dropped.
    """
    v = _col(value)
    text = v.cast("string")
    pattern = r"^(-?)([0-9]+)(?:\.([0-9]+))?E(-?[0-9]+)$"
    sign = F.regexp_extract(text, pattern, 1)
    whole = F.regexp_extract(text, pattern, 2)
    digits = F.concat(whole, F.regexp_extract(text, pattern, 3))
    point = F.length(whole) + F.regexp_extract(text, pattern, 4).cast("int")
    expanded = (F.when(point <= 0, F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -point), digits))
                .when(point >= F.length(digits),
                      F.concat(sign, digits, F.repeat(F.lit("0"), point - F.length(digits))))
                .otherwise(F.concat(sign, digits.substr(F.lit(1), point), F.lit("."),
                                    digits.substr(point + 1, F.length(digits)))))
    plain = F.when(text.contains("E"), expanded).otherwise(text)
    plain = F.regexp_replace(F.regexp_replace(plain, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return (F.when(F.isnan(v), F.lit("NaN"))
            .when(v == F.lit(float("inf")), F.lit("Infinity"))
            .when(v == F.lit(float("-inf")), F.lit("-Infinity"))
            .otherwise(plain))


def iso_timestamp(ts: Column | None = None) -> Column:
    """ISO-8601 text with microseconds, as yyyy-MM-ddTHH:mm:ss.ffffff."""
    return F.date_format(ts if ts is not None else F.current_timestamp(),
                         "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")

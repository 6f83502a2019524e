"""Code lookups, keys and labels used by the warehouse and the for-hire jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cablake.functions.time import format_seconds

# Payment type codes and their descriptions, as the trip releases define them.
PAYMENT_TYPES = {
    1: "Credit Card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payment_description(c: Column | str) -> Column:
    """Description of a payment type code; NULL for any other code or NULL."""
    c = _col(c)
    expr = None
    for code, text in PAYMENT_TYPES.items():
        expr = (F.when(c == code, F.lit(text))) if expr is None else expr.when(c == code, F.lit(text))
    return expr


def payment_description_sql(column: str) -> str:
    """The same mapping as a SQL ``CASE`` expression, for SQL-defined models."""
    arms = " ".join(f"WHEN {code} THEN '{text}'" for code, text in PAYMENT_TYPES.items())
    return f"CASE {column} {arms} END"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the fields as text joined by ``-``; NULL fields count as ''."""
    parts = []
    for c in cols:
        c = _col(c)
        parts.append(F.coalesce(c.cast("string"), F.lit("")))
    return F.md5(F.concat_ws("-", *parts))


def trip_key(vendor: Column | str, pickup: Column | str) -> Column:
    """Trip id of the staging models: MD5 of ``VENDOR-PICKUP``."""
    return surrogate_key(vendor, format_seconds(pickup))


def replace_text(c: Column | str, search: str, replacement: str) -> Column:
    """Literal, case-sensitive replacement of every occurrence of ``search``."""
    return F.replace(_col(c), F.lit(search), F.lit(replacement))


def base_number_label(c: Column | str) -> Column:
    """Coded label of a dispatching base number such as ``B00021``.

    n is the integer written after the first character. The label is ``s/``
    when 7 divides n, else ``a/`` when 3 does, else ``e/``, followed by n in
    lower-case hexadecimal with at least three digits. Text that is not an
    integer after the first character (a trailing space, a letter) gives NULL.
    """
    c = _col(c)
    rest = F.substring(c, 2, 1 << 30)
    n = F.when(rest.rlike(r"^[0-9]+\z"), rest.try_cast("bigint"))
    prefix = F.when(n % 7 == 0, F.lit("s/")).when(n % 3 == 0, F.lit("a/")).otherwise(F.lit("e/"))
    return F.when(n.isNotNull(), F.concat(prefix, F.format_string("%03x", n)))


def base_number_label_sql(column: str) -> str:
    """The base-label rule as a Spark SQL expression."""
    n = f"try_cast(substring({column}, 2) AS BIGINT)"
    return (
        f"CASE WHEN substring({column}, 2) RLIKE r'^[0-9]+\\z' AND {n} IS NOT NULL THEN "
        f"concat(CASE WHEN {n} % 7 = 0 THEN 's/' WHEN {n} % 3 = 0 THEN 'a/' ELSE 'e/' END, "
        f"format_string('%03x', {n})) END"
    )


def register_sql_functions(spark) -> None:
    """Register the code lookups as temporary SQL functions, so SQL-defined models
    can call ``payment_type_description(payment_type)`` and
    ``base_number_label(dispatching_base_num)`` like macros."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION payment_type_description(payment_type INT) "
        f"RETURNS STRING RETURN {payment_description_sql('payment_type')}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION base_number_label(base_num STRING) "
        f"RETURNS STRING RETURN {base_number_label_sql('base_num')}"
    )

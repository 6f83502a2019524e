"""Column expressions. Every function returns a ``Column`` built from Spark's
own functions, so it stays inside whole-stage code generation."""

from cablake.functions.codes import (
    base_number_label,
    payment_description,
    replace_text,
    surrogate_key,
)
from cablake.functions.money import exact_mean, exact_sum
from cablake.functions.time import (
    hour_start,
    month_start,
    parse_timestamp,
    to_date,
    truncate_time,
)

__all__ = [
    "base_number_label",
    "exact_mean",
    "exact_sum",
    "hour_start",
    "month_start",
    "parse_timestamp",
    "payment_description",
    "replace_text",
    "surrogate_key",
    "to_date",
    "truncate_time",
]

"""Column expressions shared by the models; thin over ``pyspark.sql.functions``."""

from strata.functions.stamps import (
    iso_column,
    iso_text,
    parse_iso_ntz,
    parse_order_date,
    round_money,
    stamp,
)
from strata.functions.text import (
    EDGE_WHITESPACE,
    lower_full,
    lower_stripped,
    strip_ws,
    upper_full,
    upper_stripped,
)

__all__ = [
    "EDGE_WHITESPACE",
    "iso_column",
    "iso_text",
    "lower_full",
    "lower_stripped",
    "parse_iso_ntz",
    "parse_order_date",
    "round_money",
    "stamp",
    "strip_ws",
    "upper_full",
    "upper_stripped",
]

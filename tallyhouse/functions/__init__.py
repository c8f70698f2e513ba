"""Column expressions shared by the transforms: cleaning, parsing, keys, money."""

from tallyhouse.functions.columns import (
    blank_to,
    cents,
    clean_customer_id,
    date_key,
    exact_money_sum,
    lenient_double,
    lenient_int,
    parse_event_time,
    parse_timestamp,
    ratio_half_up,
    round_money,
    strict_int,
    strip_cancel_prefix,
    surrogate_key,
    timestamp_text,
    upper_trim,
)

__all__ = [
    "blank_to",
    "cents",
    "clean_customer_id",
    "date_key",
    "exact_money_sum",
    "lenient_double",
    "lenient_int",
    "parse_event_time",
    "parse_timestamp",
    "ratio_half_up",
    "round_money",
    "strict_int",
    "strip_cancel_prefix",
    "surrogate_key",
    "timestamp_text",
    "upper_trim",
]

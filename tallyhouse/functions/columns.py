"""Built-in column expressions for the cleaning and modelling rules.

Everything here returns a ``Column`` made of Spark built-ins, so the rules stay
inside whole-stage codegen and never cross into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import EVENT_TIME_FORMATS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: The usual event time; a cast reads it several times faster than a format pattern does.
PLAIN_TIME, PLAIN_FORMAT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z", "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def parse_timestamp(c: Column | str, formats: Iterable[str] = EVENT_TIME_FORMATS, trim: bool = True) -> Column:
    """Parse text with the first format that matches it wholly; NULL if none does.

    Dates without a time mean midnight.  Impossible dates such as 31-02-2025
    give NULL rather than rolling over.  The result is a zone-less timestamp
    (the session zone is pinned to UTC, so the conversion is exact).
    """
    text = F.trim(_col(c)) if trim else _col(c)
    formats = list(formats)
    parsed = F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats]).cast("timestamp_ntz")
    if formats[0] != PLAIN_FORMAT:
        return parsed
    return F.when(text.rlike(PLAIN_TIME), text.try_cast("timestamp_ntz")).otherwise(parsed)


def parse_event_time(c: Column | str) -> Column:
    """Event time of a landing line under the feed formats."""
    return parse_timestamp(c, EVENT_TIME_FORMATS, trim=True)


def upper_trim(c: Column | str) -> Column:
    return F.upper(F.trim(_col(c)))


def blank_to(c: Column | str, default: str) -> Column:
    """Replace NULL or empty text by a sentinel."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


def strip_cancel_prefix(c: Column | str) -> Column:
    """Trim an invoice number and drop one leading C or c (a cancellation twin)."""
    return F.regexp_replace(F.trim(_col(c)), "^[Cc]", "")


def clean_customer_id(c: Column | str, unknown: str = "Unknown") -> Column:
    """Trimmed customer id without a trailing '.0'; Unknown when NULL or blank."""
    return blank_to(F.regexp_replace(F.trim(_col(c)), r"\.0$", ""), unknown)


def strict_int(c: Column | str) -> Column:
    """An optional sign and digits as int; anything else (or overflow) is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def lenient_double(c: Column | str) -> Column:
    """A decimal number, with or without exponent, as double; other text is NULL.

    Words such as NaN or Infinity and type suffixes as in 3d are not numbers here.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"), t.try_cast("double"))


def lenient_int(c: Column | str) -> Column:
    """Numeric text rounded half-up to a whole number ('3.0' is 3)."""
    return F.round(lenient_double(c)).try_cast("int")


def round_money(c: Column) -> Column:
    """Round half-up to cents through decimals, returned as double."""
    return F.round(c.try_cast("decimal(38,10)"), 2).cast("double")


def cents(c: Column | str) -> Column:
    """A two-decimal amount as a whole number of cents (exact)."""
    return F.round(_col(c).try_cast("decimal(38,10)") * 100).try_cast("long")


def exact_money_sum(c: Column | str) -> Column:
    """Sum of two-decimal amounts, exact to the cent whatever the order of addition.

    Summing integer cents keeps the partial aggregates in a fixed-width hash
    buffer; the total is converted back to a double once.  NULL over no rows.
    """
    return F.sum(cents(c)) / F.lit(100.0)


def ratio_half_up(numerator: Column, denominator: Column, decimals: int = 2, numerator_scale: int = 0) -> Column:
    """Exact ``numerator / denominator / 10**numerator_scale`` rounded half-up.

    Both inputs are whole numbers; the arithmetic stays in integers so no
    intermediate rounding can move a value across a half boundary.
    NULL when either input is NULL or the denominator is zero.
    """
    shift = decimals - numerator_scale
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    if shift >= 0:
        top = F.abs(n) * F.lit(10**shift).cast("decimal(38,0)")
        bottom = F.abs(d)
    else:
        top = F.abs(n)
        bottom = F.abs(d) * F.lit(10 ** (-shift)).cast("decimal(38,0)")
    # round half-up of top / bottom = floor((2 * top + bottom) / (2 * bottom))
    a = (top * 2 + bottom).cast("decimal(38,0)")
    b = (bottom * 2).cast("decimal(38,0)")
    whole = ((a - a % b) / b).cast("long")
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -whole).otherwise(whole)
    return F.when(d.isNull() | n.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(
        signed.cast("double") / F.lit(float(10**decimals))
    )


def date_key(ts: Column | str) -> Column:
    """yyyymmdd integer key of a timestamp or date."""
    t = _col(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def timestamp_text(ts: Column | str) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss' text, used inside hashed keys."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")


def surrogate_key(*parts: Column | str) -> Column:
    """60-bit integer key: the first 15 hex digits of the MD5 of the parts joined.

    A pure function of its inputs, so reruns and incremental refreshes never
    change a key, and any engine with MD5 can reproduce it.
    """
    text = F.concat(*[_col(p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")

"""Parsing of text-typed dates, money and coordinates into typed columns.

Spark's ``MM/dd/yyyy`` rejects ``2/7/2015``; single-letter patterns accept padded and
unpadded fields, so every pattern here uses them, and ``try_`` forms turn bad text into
NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text formats of the source systems (Spark datetime patterns).
US_DATETIME = "M/d/yyyy H:mm"
US_DATE = "M/d/yyyy"
ISO_DATE = "yyyy-MM-dd"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c, fmt: str = US_DATE) -> Column:
    """Date from text, NULL when the text does not parse."""
    return F.try_to_date(_col(c), fmt)


def parse_timestamp_ntz(c, fmt: str = US_DATETIME) -> Column:
    """Zone-free timestamp from text, NULL when the text does not parse."""
    c = _col(c)
    return F.when(F.try_to_date(c, fmt).isNotNull(), F.to_timestamp_ntz(c, F.lit(fmt)))


def money(amount, scale: int = 2, precision: int = 18) -> Column:
    """Round a decimal amount half up and fix its type."""
    return F.round(_col(amount), scale).cast(f"decimal({precision},{scale})")


def line_amount(quantity="quantity", unit_price="unit_price") -> Column:
    """round(quantity * unit_price, 2) computed in decimal, half up."""
    q = _col(quantity).cast("decimal(12,0)")
    p = _col(unit_price).cast("decimal(20,6)")
    return money(q * p)


def signed_coordinate(c) -> Column:
    """'57.05N' -> 57.05, '10.33W' -> -10.33; S and W are negative."""
    c = F.upper(F.trim(_col(c)))
    value = F.regexp_extract(c, r"^([0-9]+(?:\.[0-9]+)?)", 1).try_cast("double")
    hemi = F.substring(c, -1, 1)
    return F.when(hemi.isin("S", "W"), -value).when(hemi.isin("N", "E"), value)


def is_cancellation(invoice_no="invoice_no") -> Column:
    return F.coalesce(_col(invoice_no).startswith("C"), F.lit(False))

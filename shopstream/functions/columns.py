"""Scalar column expressions: time parts, strict parsing, masking, shares, ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space in posted values (Unicode-aware, like str.strip).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Exact textual forms accepted by the strict parsers; \z, unlike $, allows no final line break.
WALL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
PLAIN_DIGITS_PATTERN = r"^[0-9]+\z"


def strip_space(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp."""
    return F.unix_millis(ts)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp, in the session zone (UTC)."""
    return F.to_date(ts)


def two_digit_hour(ts: Column) -> Column:
    """Hour of a timestamp as text 00-23."""
    return F.date_format(ts, "HH")


def strict_wall_time(s: Column) -> Column:
    """Timestamp from text written exactly ``yyyy-MM-dd HH:mm:ss``; else null."""
    return F.when(s.rlike(WALL_TIME_PATTERN),
                  F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")))


def strict_date(s: Column) -> Column:
    """Date from text written exactly ``yyyy-MM-dd`` that is a real calendar day."""
    return F.when(s.rlike(DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def plain_money(s: Column) -> Column:
    """Plain decimal text (optional minus, digits, up to two decimals) to DECIMAL(18,2)."""
    return F.when(s.rlike(PLAIN_DECIMAL_PATTERN), s.try_cast("decimal(18,2)")).cast("decimal(18,2)")


def plain_int(s: Column) -> Column:
    """Integer written in plain digits; anything else, or an overflow, is null."""
    return F.when(s.rlike(PLAIN_DIGITS_PATTERN), s.try_cast("int")).cast("int")


def mask_phone(s: Column) -> Column:
    """First three characters, ``****``, then every character from the eighth on."""
    return F.overlay(s, F.lit("****"), F.lit(4), F.lit(4))


def percent_half_up(n: Column, total: Column) -> Column:
    """Share as a percent with one decimal, half up, computed without earlier rounding."""
    return F.when(total > 0, F.floor(n * F.lit(1000.0) / total + F.lit(0.5)) / F.lit(10.0)
                  ).otherwise(F.lit(0.0)).cast("double")


def age_in_365_day_years(birthday: Column, as_of: Column) -> Column:
    """Whole 365-day periods from birthday to as_of (runs ahead of calendar age)."""
    return F.floor(F.datediff(as_of, birthday) / F.lit(365)).cast("int")


def round_half_up(x: Column, digits: int) -> Column:
    return F.round(x, digits)

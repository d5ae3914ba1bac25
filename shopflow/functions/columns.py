"""Column expressions shared by the table builders (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopflow.schemas import MONEY

DIGITS = r"^[0-9]+\z"


def md5_key(prefix: str, *parts) -> Column:
    """Deterministic surrogate key: lower-case hex MD5 of the prefix and parts.

    Parts are joined with ':' after the prefix, e.g. ``record:<message_id>:<item_index>``.
    """
    pieces = [F.lit(prefix)]
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(":"))
        pieces.append(part.cast("string") if isinstance(part, Column) else F.col(part).cast("string"))
    return F.md5(F.concat(*pieces))


def session_id(user_col: str | Column, number_col: str | Column) -> Column:
    """First 16 hex digits of MD5('<user_id>_<session_number>')."""
    user = F.col(user_col) if isinstance(user_col, str) else user_col
    number = F.col(number_col) if isinstance(number_col, str) else number_col
    return F.substring(F.md5(F.concat(user, F.lit("_"), number.cast("string"))), 1, 16)


def to_money(c: Column) -> Column:
    """Text or number as decimal(12,4), rounded half-up; null when not a number or out of range."""
    return F.trim(c).try_cast(MONEY)


def to_int_exact(c: Column) -> Column:
    """Integer text (optional sign, digits) as int; anything else is null."""
    return F.when(F.trim(c).rlike(r"^[+-]?[0-9]+\z"), F.trim(c).try_cast("int"))


def to_int_rounded(c: Column) -> Column:
    """A number rounded half-to-even to an integer ('3.0' and '2.7' give 3); null otherwise."""
    d = c.try_cast("double")
    return F.when(~F.isnan(d), F.bround(d, 0).try_cast("int"))


def iso_timestamp(c: Column) -> Column:
    """ISO 8601 text as a timestamp (UTC for 'Z'); null when unparseable."""
    return c.try_cast("timestamp")


def utc_date_text(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)

"""Column expressions that type the host application's loosely typed fields.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The service statuses of the host application, in their canonical spelling.
SERVICE_STATUSES = ["Active", "Suspended", "Terminated", "Pending", "Cancelled", "Fraud"]

COST = "decimal(20,12)"
COST_SUM = "decimal(26,12)"
RATE = "decimal(10,5)"
MONEY = "decimal(18,2)"
CONVERTED = "decimal(38,17)"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_lower(c: Column | str) -> Column:
    return F.lower(F.trim(col(c)))


def status_is(c: Column | str, *names: str) -> Column:
    """Status test that ignores case and surrounding white space."""
    return trimmed_lower(c).isin([n.lower() for n in names])


def canonical_status(c: Column | str) -> Column:
    """A service status written in its canonical spelling, NULL if unknown."""
    low = trimmed_lower(c)
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for name in SERVICE_STATUSES:
        expr = expr.when(low == name.lower(), F.lit(name))
    return expr


def empty_to_null(c: Column | str) -> Column:
    """Trimmed text, NULL when nothing is left."""
    t = F.trim(col(c))
    return F.when(t != "", t)


def truthy(c: Column | str) -> Column:
    """Host flag semantics: non-empty and not '0' is true; NULL is false."""
    t = F.trim(col(c).cast("string"))
    return F.coalesce((t != "") & (t != "0"), F.lit(False))


def int_text(c: Column | str) -> Column:
    """An integer typed as text; empty or non-numeric gives NULL."""
    return _try_cast(F.trim(col(c)), "int")


def long_text(c: Column | str) -> Column:
    return _try_cast(F.trim(col(c)), "bigint")


def decimal_text(c: Column | str, dtype: str) -> Column:
    return _try_cast(F.trim(col(c)), dtype)


def _try_cast(c: Column, dtype: str) -> Column:
    return c.try_cast(dtype)


def host_date(c: Column | str) -> Column:
    """A 'YYYY-MM-DD' text date; zero dates, empty or unparsable text give NULL."""
    t = F.trim(col(c))
    return F.when(
        t.rlike(r"^\d{4}-\d{2}-\d{2}$") & (t != "0000-00-00"),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd")).cast("date"),
    )


def stripped_decimal_text(c: Column | str, places: int = 12) -> Column:
    """Decimal rounded half-up to ``places`` and written without trailing zeros."""
    s = F.round(col(c), places).cast(f"decimal(38,{places})").cast("string")
    s = F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(s, r"\.$", "")


def money_text(amount: Column | str, prefix: Column | str) -> Column:
    """Money as the client area prints it: prefix, '-', digits grouped by a
    space and a comma as decimal point ('$1 234 567,89')."""
    return F.concat(F.coalesce(col(prefix), F.lit("")), format_money(amount))


def format_money(amount: Column | str, places: int = 2, point: str = ",", thousands: str = " ") -> Column:
    """An amount with the given number of places and separators ('-1 234,50'); ``thousands`` may be empty."""
    a = col(amount)
    sign = F.when(a < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.translate(F.format_number(F.abs(a), places), ".,", point + thousands))


def hour10_start(ts: Column | str) -> Column:
    """Start of the [h:10, h+1:10) window holding ``ts``."""
    return F.date_trunc("hour", col(ts) - F.expr("INTERVAL 10 MINUTES")) + F.expr(
        "INTERVAL 10 MINUTES"
    )

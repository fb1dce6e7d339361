"""Time keys, exact money arithmetic and text trimming as Column expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F



def col_or_name(c: Column | str) -> Column:
    """A Column for a column name, or the Column itself."""
    return F.col(c) if isinstance(c, str) else c


def month_key(c: Column | str) -> Column:
    """year * 100 + month of a date or timestamp, as an int (2024-02-29 -> 202402)."""
    c = col_or_name(c)
    return (F.year(c) * 100 + F.month(c)).cast("int")


def day_text(c: Column | str) -> Column:
    """A date or timestamp as ``yyyyMMdd`` text."""
    return F.date_format(col_or_name(c), "yyyyMMdd")


def day_number(c: Column | str) -> Column:
    """A date or timestamp as the number yyyyMMdd (2024-01-05 -> 20240105)."""
    c = col_or_name(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("long")


def time_text(c: Column | str) -> Column:
    """Time of day as ``HH:mm:ss.SSSSSS`` on a 24-hour clock.

    The session zone is pinned to UTC (see :mod:`meterwise.config`), so a
    zone-less timestamp prints unshifted.
    """
    return F.date_format(col_or_name(c), "HH:mm:ss.SSSSSS")


def rtrim_blanks(c: Column | str) -> Column:
    """Remove trailing blanks, the padding of fixed-width codes."""
    return F.rtrim(col_or_name(c))


def exact_price(usage: Column, price: Column, discount: Column, divisor: int = 1) -> Column:
    """usage * price * (100 - discount) / divisor, exact, rounded half up to cents.

    With the default divisor of 1 the discount factor is applied as stored, so
    50.00 units at 50.00 with discount 0.00 price to 250000.00.  The result is
    a wide decimal; :func:`fits_money` tells whether it fits ``decimal(10,2)``.
    Any NULL factor gives NULL.
    """
    factor = F.lit(100) - discount
    product = usage * price * factor
    if divisor != 1:
        product = product / F.lit(divisor)
    return F.round(product, 2)


MONEY_LIMIT = 10**8


def fits_money(amount: Column) -> Column:
    """True when a cents-rounded amount fits ``decimal(10,2)``; NULL stays NULL."""
    return F.abs(amount) < F.lit(MONEY_LIMIT)


def round_ratio(total: Column, count: Column, places: int) -> Column:
    """total / count rounded half away from zero to ``places`` decimals, exactly.

    Spark's decimal division rounds the quotient to a fixed scale first, and a
    second rounding on top of that can go wrong for long repeating quotients.
    Working in whole cents keeps the result exact: with c the total in cents,
    the result in units of 10**-places is floor((2|c| 10**places + 100 n) /
    (200 n)) carrying the sign of c, and floor(a / b) is (a - pmod(a, b)) / b.
    NULL when ``total`` is NULL or ``count`` is not positive.
    """
    wide = "decimal(38,0)"
    cents = (total * 100).cast(wide)
    n = count.cast(wide)
    numer = (F.abs(cents) * F.lit(2 * 10**places).cast(wide) + n * F.lit(100).cast(wide)).cast(wide)
    denom = (n * F.lit(200).cast(wide)).cast(wide)
    units = ((numer - F.pmod(numer, denom)) / denom).cast(wide)
    signed = F.when(cents < 0, -units).otherwise(units)
    scaled = signed * F.lit(Decimal(1).scaleb(-places)) if places else signed
    return F.when(count > 0, scaled.cast(f"decimal(38,{places})"))

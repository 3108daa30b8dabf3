"""Exact money arithmetic.

Line amounts are decimals and are summed as decimals, so totals do not depend
on the order in which partitions are combined; a result becomes a double only
at the very end. Decimal rounding in Spark is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE = T.DecimalType(19, 4)
CENTS = T.DecimalType(18, 2)
# Spark casts a double to decimal through its shortest printed form, so a
# discount of 0.15 is read as exactly 0.15. Sixteen places keep gross x discount inside 38 digits, so the
# product is exact before it is rounded to cents.
DISCOUNT = T.DecimalType(18, 16)
# Sums are narrowed to 20 digits before a division so the quotient keeps at
# least 14 decimal places: enough to round the result to cents exactly.
TOTAL = T.DecimalType(20, 2)
COUNT = T.DecimalType(20, 0)


def gross_amount(unit_price: Column, quantity: Column) -> Column:
    """unit price x quantity, as decimal(19,4)."""
    return (unit_price * quantity).cast(PRICE)


def discount_amount(gross: Column, discount: Column) -> Column:
    """gross x discount rounded to cents, half away from zero."""
    return F.round(gross * discount.cast(DISCOUNT), 2).cast(CENTS)


def net_amount(gross: Column, discount_amt: Column) -> Column:
    """gross minus the (already rounded) discount, rounded to cents."""
    return F.round(gross - discount_amt, 2).cast(CENTS)


def money_sum(col: Column) -> Column:
    """Sum of a cents column, exact; decimal(28,2)."""
    return F.sum(col)


def as_double(col: Column) -> Column:
    return col.cast(T.DoubleType())


def _exact(col: Column, kind: T.DecimalType) -> Column:
    return col.cast(kind)


def percent_of(part: Column, whole: Column, places: int | None = 2,
               kind: T.DecimalType = TOTAL) -> Column:
    """part x 100 / whole as a double; NULL when whole is 0 or NULL.

    With ``places`` the quotient is rounded half away from zero on the exact
    decimal value before it becomes a double.
    """
    quotient = F.try_divide(_exact(part, kind) * F.lit(100).cast("decimal(3,0)"),
                            _exact(whole, kind))
    if places is not None:
        quotient = F.round(quotient, places)
    return quotient.cast(T.DoubleType())


def count_percent(part: Column, whole: Column, places: int | None = 2) -> Column:
    """percent_of for integer counts."""
    return percent_of(part, whole, places, kind=COUNT)


def rounded_ratio(part: Column, whole: Column, places: int = 2) -> Column:
    """part / whole rounded half away from zero; NULL when whole is 0."""
    quotient = F.try_divide(_exact(part, TOTAL), _exact(whole, COUNT))
    return F.round(quotient, places).cast(T.DoubleType())


def growth_percent(current: Column, previous: Column) -> Column:
    """(current - previous) x 100 / previous, two places; NULL on 0 or NULL."""
    return percent_of(current - previous, previous, 2)


def percent_text(part: Column, whole: Column) -> Column:
    """Share as text: '11.17%', '5%', '0.5%'; '' when the share is undefined.

    The share is rounded to cents as a decimal, printed, and stripped of
    trailing zeros and a trailing dot.
    """
    quotient = F.try_divide(_exact(part, TOTAL) * F.lit(100).cast("decimal(3,0)"),
                            _exact(whole, TOTAL))
    text = F.regexp_replace(F.round(quotient, 2).cast(T.DecimalType(38, 2)).cast("string"),
                            r"\.?0+$", "")
    return F.coalesce(F.concat(text, F.lit("%")), F.lit(""))

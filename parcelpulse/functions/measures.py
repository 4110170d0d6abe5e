"""Delivery predicates and the rate arithmetic every report shares.

Each predicate is defined once here and reused by the diagnostics, the dashboard
measures and the streaming monitors, so they cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import DELIVERED, DELIVERED_STATUSES
from .text import _col


def is_delivered(status: Column | str = "delivery_status") -> Column:
    """Delivered at the first attempt: status exactly Delivered or Delivered - Late."""
    return _col(status).isin(*DELIVERED_STATUSES)


def is_failed(status: Column | str = "delivery_status") -> Column:
    """A failed attempt: the status begins with 'failed' in any letter case."""
    return F.lower(F.substring(_col(status), 1, 6)) == "failed"


def is_otif(
    status: Column | str = "delivery_status",
    complete: Column | str = "order_complete",
    actual: Column | str = "actual_delivery_date",
    promised: Column | str = "promised_delivery_date",
) -> Column:
    """On time and in full: status exactly Delivered, order complete 'Y' and actual <= promised.

    A NULL in any test counts as false, never as NULL.
    """
    test = (_col(status) == DELIVERED) & (_col(complete) == "Y") & (_col(actual) <= _col(promised))
    return F.coalesce(test, F.lit(False))


def lead_time_days(ship: Column | str = "ship_date", actual: Column | str = "actual_delivery_date") -> Column:
    """Calendar days from ship date to actual delivery date, NULL if either is missing."""
    return F.datediff(_col(actual), _col(ship))


def count_where(cond: Column) -> Column:
    """Number of rows where the condition is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def pct(n: Column | str, d: Column | str) -> Column:
    """100 * n / d rounded half up to two decimals, as DOUBLE; NULL when d is 0 or NULL.

    Computed in exact integer arithmetic so that ties such as 23 of 4,000 (0.575)
    round up to 0.58 whatever the floating-point representation would say.
    """
    n = _col(n).cast("long")
    d = F.nullif(_col(d).cast("long"), F.lit(0))
    scaled = n * 10000
    rem = F.pmod(scaled, d)
    # scaled - rem is an exact multiple of d, so this decimal division is exact.
    quot = ((scaled - rem).cast("decimal(38,0)") / d.cast("decimal(38,0)")).cast("long")
    hundredths = quot + F.when(rem * 2 >= d, 1).otherwise(0)
    return hundredths.cast("double") / 100.0


def ratio(n: Column | str, d: Column | str) -> Column:
    """Unrounded n / d as DOUBLE; NULL when d is 0 (DAX DIVIDE)."""
    return F.try_divide(_col(n).cast("double"), _col(d).cast("double"))

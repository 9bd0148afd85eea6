"""Money aggregates.

Amounts are doubles carrying currency values, nearly always with two decimals.
Summing them as they are gives totals whose last bits depend on the order rows
meet in a shuffle, so two runs of the same job can disagree and group totals need
not add up to the grand total. Amounts are therefore summed in minor units
(cents): a two-decimal amount is a whole number there, and sums of whole doubles
are exact in any order up to 2**53, about 90 trillion currency units. The total is
divided once at the end, which gives the double nearest to the decimal total.

Finer and larger amounts are kept as they are and add to the sum like any double.
NaN and infinity make the total so too, as does an amount beyond 1e306, which has no
double in minor units. ``scale`` is the
number of decimals that make a minor unit (2 for cents); with ``scale=None`` the
amounts are summed as plain doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minor_units(amount: Column | str, scale: int = 2) -> Column:
    """Amount in minor units as a double, whole unless the amount is finer; NULL if missing."""
    units = _col(amount) * F.lit(float(10**scale))
    whole = F.abs(units - F.rint(units)) <= F.abs(units) * F.lit(1e-12)
    return F.when(whole, F.rint(units)).otherwise(units)


def from_minor_units(units: Column | str, scale: int = 2) -> Column:
    """Double value of a sum of minor units (NULL stays NULL)."""
    return (_col(units) / F.lit(10**scale)).cast("double")


def money_sum(amount: Column | str, scale: int | None = 2) -> Column:
    """Sum of the non-NULL amounts as a double; NULL when there are none."""
    if scale is None:
        return F.sum(_col(amount))
    return from_minor_units(F.sum(minor_units(amount, scale)), scale)


def count_and_amount(
    id_col: str = "id", amount_col: str = "amount", scale: int | None = 2
) -> list[Column]:
    """The two figures every report carries.

    ``count``  - rows with a non-NULL id (repeats count each time);
    ``amount`` - sum of non-NULL amounts, NULL when there are none.
    """
    return [
        F.count(F.col(id_col)).alias("count"),
        money_sum(amount_col, scale).alias("amount"),
    ]

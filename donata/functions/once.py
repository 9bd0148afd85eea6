"""Compute expensive column expressions exactly once per row.

Catalyst pushes filters below projections by substituting each column's
defining expression into the condition. For a cheap column that is what we
want; for a parse (of a time text or a JSON line) it means the parse runs once
in the filter and again in the projection - or many times, when the condition
refers to several columns derived from it. ``evaluate_once`` returns the
columns from a generator (``inline`` of a one-element array): filters on
generated columns are never pushed below the generator, so the expression is
evaluated once and every later reference reads its result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, **cols: Column) -> DataFrame:
    """``df`` with the named columns appended, each expression evaluated once per row."""
    packed = F.struct(*[c.alias(name) for name, c in cols.items()])
    return df.select("*", F.inline(F.array(packed)))

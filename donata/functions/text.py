"""Trimming of names, codes and times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Unicode counts as white space.
WHITE_SPACE = (
    "\t\n\x0b\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: Column | str) -> Column:
    """The text without white space at its ends; NULL stays NULL."""
    return F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(WHITE_SPACE))


def trimmed_or_null(text: Column | str) -> Column:
    """The trimmed text, NULL if nothing is left."""
    return F.nullif(trimmed(text), F.lit(""))

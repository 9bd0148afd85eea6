"""Donations for sharing: donors told apart by a key instead of their names.

A plain hash of a name can be tested by hashing likely names. The key is therefore a
keyed hash (HMAC with SHA-256): without the secret nobody can compute or check one,
and with the same secret a donor keeps the same key in every table and run.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes that SHA-256 takes at a time, and the two constants that HMAC mixes into its key.
_BLOCK, _INNER, _OUTER = 64, 0x36, 0x5C


def _sha256(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _told_apart(name: str) -> Column:
    """The name's bytes after their number, so that no two pairs of names read the same; NULL unlike an empty text."""
    size = F.coalesce(F.octet_length(name).cast("string"), F.lit("none"))
    return F.concat(size, F.lit(":"), F.coalesce(name, F.lit(""))).cast("binary")


def anonymize_donations(donations: DataFrame, secret: bytes) -> DataFrame:
    """``donations`` with ``donor_key`` in place of the donor's names; NULL if both names are.

    A donor is a pair of first and last name exactly as stored. ``secret`` should be 32
    random bytes, kept apart from the result. It travels as data, not as part of the
    query, so neither the output nor the query's plan and event log show it.
    """
    if not secret:
        raise ValueError("a secret is needed, or anyone could compute the keys")
    block = (hashlib.sha256(secret).digest() if len(secret) > _BLOCK else secret).ljust(_BLOCK, b"\0")
    pads = [bytearray(b ^ pad for b in block) for pad in (_INNER, _OUTER)]
    mixed = donations.sparkSession.createDataFrame([pads], "__inner binary, __outer binary")
    names = ["donorFirstName", "donorLastName"]
    key = F.lower(F.hex(_sha256(F.col("__outer"), _sha256(F.col("__inner"), *map(_told_apart, names)))))
    known = F.coalesce(*names).isNotNull()
    keyed = donations.join(F.broadcast(mixed)).withColumn("donor_key", F.when(known, key))
    return keyed.drop(*names, "__inner", "__outer")

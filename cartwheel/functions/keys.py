"""Surrogate keys derived from natural keys.

A dimension row's id is the first 15 hex digits of the MD5 of its natural key, read as
a positive 60-bit long. Facts compute the same expression from their own columns, so
they need no join to find user, device or page ids. Each part of the key is marked
as NULL or as a value before joining, so (NULL, 'a') and ('a', NULL) differ. A
dimension checks its ids for clashes when it is built and re-keys the few clashing
rows (see :func:`cartwheel.operators.dimensions.hash_ids`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between key parts and the marker of a NULL part.
PART_SEPARATOR = "\u001f"
NULL_PART = "\\N"


def key_text(*parts: Column, salt: int = 0) -> Column:
    """Unambiguous text of a composite key (NULL-marked parts; an optional re-keying salt)."""
    marked = [F.when(p.isNull(), F.lit(NULL_PART)).otherwise(F.concat(F.lit("="), p.cast("string"))) for p in parts]
    if salt:
        marked.append(F.lit(f"#{salt}"))
    return F.concat_ws(PART_SEPARATOR, *marked)


def key_hash(*parts: Column, salt: int = 0) -> Column:
    """Positive 60-bit id of a composite key."""
    return F.conv(F.substring(F.md5(key_text(*parts, salt=salt)), 1, 15), 16, 10).cast("long")


def spread_null(key: Column, *salt: Column) -> Column:
    """A join key whose NULLs become distinct never-matching values.

    Rows with a NULL key cannot match, but a shuffle join would still send them all to
    one task; marking them with a hash of other row columns spreads them instead.
    """
    return F.when(key.isNull(), F.concat(F.lit("\u0000"), F.xxhash64(*salt).cast("string"))).otherwise(key.cast("string"))

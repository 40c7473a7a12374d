"""Text normalization expressions used while flattening and staging events."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that become "_" in flattened column names: space . - / : ( )
_UNSAFE_NAME_CHARS = re.compile(r"[ .\-/:()]")


def sanitize_name(name: str) -> str:
    """Column-name form of a parameter key or nested path."""
    return _UNSAFE_NAME_CHARS.sub("_", str(name))


def blank_to_null(c: Column) -> Column:
    """Exactly ``''`` becomes NULL; no trimming."""
    return F.nullif(c, F.lit(""))


def float_text(c: Column) -> Column:
    """Text of a double the way the flat export writes it (``125.87``, ``600001.0``, ``1e-05``, ``1e+16``).

    Plain notation for magnitudes in [1e-4, 1e16), scientific notation outside, the
    shortest digits that round-trip in both cases.
    """
    a = F.abs(c)
    plain = F.regexp_replace(c.cast("decimal(38,18)").cast("string"), "0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    java = c.cast("string")  # e.g. 1.0E16, 1.234E-5
    mant = F.regexp_extract(java, r"^(-?[0-9.]+)E", 1)
    mant = F.regexp_replace(mant, r"\.0$", "")
    exp = F.regexp_extract(java, r"E(-?[0-9]+)$", 1).cast("int")
    sci = F.concat(
        mant,
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exp).cast("string"), 2, "0"),
    )
    sci = F.when(java.contains("E"), sci).otherwise(
        # Java prints some magnitudes below 1e7 plainly where scientific notation is wanted
        java
    )
    return (
        F.when(c.isNull(), F.lit(None))
        .when(F.isnan(c), F.lit("nan"))
        .when(c == F.lit(float("inf")), F.lit("inf"))
        .when(c == F.lit(float("-inf")), F.lit("-inf"))
        .when(c == 0, F.when(c.cast("string").startswith("-"), F.lit("-0.0")).otherwise(F.lit("0.0")))
        .when((a >= 1e-4) & (a < 1e16), plain)
        .otherwise(sci)
    )


def normalize_order_id(c: Column) -> Column:
    """Order id as the warehouse stores it.

    NULL or only spaces gives NULL. Text made only of digits, ``e``, ``E``, ``.`` and
    ``+`` that reads as a number is rounded half away from zero and printed as plain
    digits (``881281.0`` and ``8.81281e5`` give ``881281``, ``007`` gives ``7``).
    Anything else, such as ``(not set)`` or ``1.2.3``, is kept as is.
    """
    whole = c.try_cast("decimal(38,0)")
    return (
        F.when(c.isNull() | (F.trim(c) == ""), F.lit(None).cast("string"))
        .when(c.rlike(r"^[0-9eE.+]+$") & whole.isNotNull(), whole.cast("string"))
        .otherwise(c)
    )


def canonical_url(c: Column) -> Column:
    """Canonical page URL.

    Removes a leading ``http://`` or ``https://`` with an optional ``www.`` (exact
    lower-case forms), cuts at the first ``?``, then removes the trailing ``/`` run, or
    everything from a backslash when one comes first; finally lower-cases. ``#fragment``
    and trailing dots stay.
    """
    no_scheme = F.regexp_replace(c, r"^https?://(www\.)?", "")
    before_query = F.split_part(no_scheme, F.lit("?"), F.lit(1))
    trimmed = F.regexp_replace(before_query, r"(?s)(?:\\.*|/+)\z", "")
    return F.lower(trimmed)

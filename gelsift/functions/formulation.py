"""Formulation identity: rounded process values, the text key and its 12-character id.

Replicate runs of one formulation share the id. The key joins the three material ids and the
rounded ratio and solids with ``|``, e.g. ``1|2|2|0.062|12.12``; crosslink time, the label and
the sample label are not part of it. The id is the first 12 hex digits of the MD5 of the key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column | str, decimals: int) -> Column:
    """Scale the double by 10**decimals, round to the nearest integer with halves to even,
    and scale back. ``rint`` on the scaled double matches NumPy's ``round`` exactly, whereas
    ``bround`` rounds the decimal value (0.5015 would give 0.502 instead of 0.501)."""
    col = F.col(c) if isinstance(c, str) else c
    scale = float(10**decimals)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def formulation_key(
    a_id: Column | str,
    b_id: Column | str,
    c_id: Column | str,
    ratio_r: Column | str,
    solids_r: Column | str,
    ratio_decimals: int = 3,
    solids_decimals: int = 2,
) -> Column:
    """``a|b|c|ratio|solids`` with the rounded values at fixed decimals.

    Inputs are validated beforehand (keys present, finite ratio and solids), so no null part
    is ever skipped. A tiny negative value prints as ``-0.000``, as C-style formatting does.
    """
    cols = [F.col(x) if isinstance(x, str) else x for x in (a_id, b_id, c_id)]
    return F.concat_ws(
        "|",
        *[c.cast("string") for c in cols],
        F.format_string(f"%.{ratio_decimals}f", ratio_r),
        F.format_string(f"%.{solids_decimals}f", solids_r),
    )


def formulation_id(key: Column | str) -> Column:
    """First 12 characters of the lowercase hex MD5 of the UTF-8 key."""
    col = F.col(key) if isinstance(key, str) else key
    return F.substring(F.md5(col.cast("binary")), 1, 12)

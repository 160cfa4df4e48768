"""Workbook header cleaning.

A raw header identical to k earlier raw headers of the same sheet first gets ``.k`` appended
(as spreadsheet readers name a repeated header). Then white space is trimmed at both ends and
every inner run of white space becomes one space. Case and other characters are kept.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_WS = re.compile(r"\s+")


def normalize_headers(raw: Sequence[object]) -> list[str]:
    """Clean a list of header names; see the module docstring for the rule."""
    seen: dict[str, int] = {}
    out = []
    for h in raw:
        text = "" if h is None else str(h)
        k = seen.get(text, 0)
        seen[text] = k + 1
        numbered = f"{text}.{k}" if k else text
        out.append(_WS.sub(" ", numbered.strip()))
    return out


def clean_header(c: Column | str) -> Column:
    """The trim-and-collapse part of the rule, as a column expression."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.regexp_replace(col, r"^\s+|\s+$", ""), r"\s+", " ")


def cleaned_header_table(headers: DataFrame) -> DataFrame:
    """Add ``clean`` to rows of (tbl, position, raw): one row per header position of a sheet.

    The k-th earlier repeat of a raw header within the same ``tbl`` is numbered ``.k`` before
    trimming, as in ``normalize_headers``. Header lists are per sheet and short, so the window
    over (tbl, raw) stays small however many sheets there are.
    """
    repeat = F.row_number().over(Window.partitionBy("tbl", "raw").orderBy("position")) - 1
    text = F.coalesce(F.col("raw"), F.lit(""))
    numbered = F.when(repeat > 0, F.concat(text, F.lit("."), repeat.cast("string"))).otherwise(text)
    return headers.withColumn("clean", clean_header(numbered))

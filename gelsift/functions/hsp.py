"""Hansen solubility parameter (HSP) distance between two materials.

The distance is the plain Euclidean distance between the (dD, dP, dH) triples, without the
factor 4 that Hansen's Ra applies to the dispersion term. Any null component gives null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def hsp_distance(first: Sequence[str | Column], second: Sequence[str | Column]) -> Column:
    """sqrt((dD1-dD2)^2 + (dP1-dP2)^2 + (dH1-dH2)^2) of two HSP column triples."""
    diffs = []
    for x, y in zip(first, second, strict=True):
        cx = F.col(x) if isinstance(x, str) else x
        cy = F.col(y) if isinstance(y, str) else y
        d = cx - cy
        diffs.append(d * d)
    return F.sqrt(diffs[0] + diffs[1] + diffs[2])

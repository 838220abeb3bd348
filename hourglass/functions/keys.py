"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*parts: Column | str, sep: str = "|") -> Column:
    """Upper-case hex MD5 of the parts joined by ``sep``; NULL when any part is NULL."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    joined = F.concat(*[c for pair in zip(cols, [F.lit(sep)] * len(cols)) for c in pair][:-1]) if sep else F.concat(*cols)
    return F.upper(F.md5(joined))

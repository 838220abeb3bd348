"""Text functions: Unicode folding with aliases, value-and-unit splitting."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def nfkc_strip(s: pd.Series) -> pd.Series:
    """Unicode NFKC compatibility folding, then leading/trailing white space removed.

    Spark has no Unicode normalization function, so this one step runs as an Arrow-batched
    pandas UDF; callers apply it to distinct values only."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v).strip())


def normalize_text(col: Column | str, aliases: Sequence[tuple[str, str]] = ()) -> Column:
    """NFKC-fold and trim, then apply ``(from, to)`` literal replacements in order."""
    out = nfkc_strip(F.col(col) if isinstance(col, str) else col)
    for old, new in aliases:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def split_value_unit(col: Column | str) -> Column:
    """Split ``'12.5g'`` into ``{value: 12.5, unit: 'g'}``.

    A leading signed decimal is the value and the trimmed rest the unit; text without a
    leading number gives a NULL value and the whole trimmed text as unit (``'1,200kcal'`` reads
    as 1 with unit ``',200kcal'``)."""
    c = F.col(col) if isinstance(col, str) else col
    pattern = r"^\s*([+-]?\d+(?:\.\d+)?)\s*(.*)$"
    has_number = c.rlike(pattern)
    value = F.regexp_extract(c, pattern, 1).try_cast("double")
    unit = F.trim(F.regexp_extract(c, pattern, 2))
    return F.struct(
        F.when(has_number, value).alias("value"),
        F.when(has_number, unit).otherwise(F.trim(c)).alias("unit"),
    )

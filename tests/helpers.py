import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import MapType

T0 = dt.datetime(2026, 4, 1, 0, 0, 0)


def at(seconds: float = 0, minutes: float = 0, hours: float = 0, days: float = 0) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds, minutes=minutes, hours=hours, days=days)


def normalized(df):
    """Columns sorted by name, maps as sorted JSON, so frames can be compared as multisets."""
    cols = []
    for f in sorted(df.schema.fields, key=lambda f: f.name):
        if isinstance(f.dataType, MapType):
            cols.append(F.to_json(F.array_sort(F.map_entries(f.name))).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def assert_same_rows(a, b):
    a, b = normalized(a), normalized(b)
    assert a.columns == b.columns
    extra, missing = a.exceptAll(b).count(), b.exceptAll(a).count()
    assert (extra, missing) == (0, 0), f"{extra} unexpected rows, {missing} missing rows"

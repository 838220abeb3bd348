"""Writing curated Parquet tables: append, replace, key-based upsert, scoped replace, compaction.

Plain Parquet has no MERGE or DELETE, so the upserts below follow the pattern a Spark user
writes by hand: read only the partitions the update touches, anti-join away the replaced keys,
union the new rows, stage the result as a Parquet table in the shared work folder (cutting
the lineage, and never reading a table while overwriting it), and write the result back with
*dynamic* partition overwrite: new files are written aside and take the place of the old ones
when all are complete, and untouched partitions are never rewritten.  Spark has no such mode for
tables without partitions, whose old files it deletes first, so these upserts need
``partition_by``.  A table's partition columns must be fixed by its key (a key never moves to
another partition); rewriting several partitions is not atomic as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.session import staged


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed table (Spark's ``_SUCCESS`` marker or data files)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return False
    return len(fs.listStatus(hpath)) > 0


def count_files(spark: SparkSession, path: str, suffix: str = "") -> int:
    """Number of data files below ``path`` (recursively), skipping markers and hidden files."""
    jvm = spark.sparkContext._jvm
    fs, hpath = _fs(spark, path)
    it = fs.listFiles(hpath, True)
    n = 0
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")) and name.endswith(suffix):
            n += 1
    del jvm
    return n


def read_table_at(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read a stored table back (partition columns are restored from the folder names)."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def append_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> None:
    """Append rows, creating the table on first use.  Rows are clustered by partition and then
    sorted by ``sort_by`` inside each file, which keeps row-group statistics selective."""
    out = df
    if partition_by:
        out = out.hint("rebalance", *map(F.col, partition_by))
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Full refresh of a (dimension) table."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def _overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str) -> None:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        out = df.hint("rebalance", *map(F.col, partition_by))
        out.write.mode("overwrite").format(fmt).partitionBy(*partition_by).save(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def _partitions(df: DataFrame, partition_by: Sequence[str]) -> set[tuple]:
    """The partition values of ``df``: a short list, as a table has few partitions for its size."""
    return {tuple(r) for r in df.select(*partition_by).distinct().collect()}


def _within(table: DataFrame, partition_by: Sequence[str], values: set[tuple]) -> DataFrame:
    """``table`` in the given partitions alone; the scan skips the others."""
    types = [table.schema[c].dataType for c in partition_by]
    wanted = [F.struct(*(F.lit(v).cast(t).alias(c) for c, v, t in zip(partition_by, row, types))) for row in values]
    return table.where(F.struct(*partition_by).isin(wanted)) if wanted else table.where("false")


def same_partitions(table: DataFrame, rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """The partitions of ``table`` that hold the partition values of ``rows``."""
    return _within(table, partition_by, _partitions(rows, partition_by))


def _replace(
    rows: DataFrame,
    path: str,
    stale: Callable[[DataFrame, str], DataFrame],
    partition_by: Sequence[str],
    fmt: str,
    near: Callable[[DataFrame], DataFrame] | None,
) -> None:
    """Delete the stored rows that ``stale(table, "left_semi")`` finds and insert ``rows``.

    ``stale(table, "left_anti")`` gives the rows to keep.  Only partitions that lose or receive rows are read in
    full and rewritten; one that is left without rows becomes an empty file.  ``near`` narrows the table to the
    partitions where stale rows can lie, so that looking for them does not read the others; None means that they
    only lie in partitions that receive new rows.
    """
    if not partition_by:
        raise ValueError("a table that is updated in place needs partition columns")
    spark = rows.sparkSession
    if not table_exists(spark, path):
        replace_table(rows, path, partition_by, fmt)
        return
    current = read_table_at(spark, path, fmt, rows.schema).select(*rows.columns)
    touched = _partitions(rows, partition_by)
    if near:
        touched |= _partitions(stale(near(current), "left_semi"), partition_by)
    current = _within(current, partition_by, touched)
    with staged(stale(current, "left_anti").unionByName(rows), "replace") as merged:
        _overwrite_partitions(merged, path, partition_by, fmt)
        folder = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
        for values in touched - _partitions(merged, partition_by):
            names = (folder(c, None if v is None else str(v)) for c, v in zip(partition_by, values))
            empty = merged.where("false").drop(*partition_by).coalesce(1)
            empty.write.mode("overwrite").format(fmt).save("/".join([path, *names]))


def merge_upsert(
    updates: DataFrame,
    path: str,
    key: Sequence[str],
    partition_by: Sequence[str],
    fmt: str = "parquet",
) -> None:
    """Upsert ``updates`` into the table at ``path`` on ``key``.

    A matched key is replaced, a new key inserted, every other row kept.  Keys in ``updates``
    must be unique.  Only partitions that receive rows are read and rewritten.
    """
    with staged(updates, "upsert") as rows:
        keys = rows.select(*key)
        _replace(rows, path, lambda table, how: table.join(keys, list(key), how), partition_by, fmt, near=None)


def replace_scopes(rows: DataFrame, path: str, scope: Sequence[str], partition_by: Sequence[str], fmt: str = "parquet",
                   scopes: DataFrame | None = None) -> None:
    """Replace all stored rows that agree with some new row in the columns ``scope``; other scopes stay.

    ``scopes`` names more scopes, which are emptied where they get no new rows.  Partition columns that are part of
    the scope tell where its stored rows lie; only those partitions are looked at."""
    with staged(rows, "update") as new:
        keys = new.select(*scope)
        keys = (keys.unionByName(scopes.select(*scope)) if scopes is not None else keys).distinct()
        with staged(keys, "scopes") as keys:
            known = [c for c in partition_by if c in scope]
            near = (lambda table: same_partitions(table, keys, known)) if known else lambda table: table
            _replace(new, path, lambda table, how: table.join(keys, list(scope), how), partition_by, fmt, near)


def replace_where(
    rows: DataFrame,
    path: str,
    scope: Column | Callable[[DataFrame], Column],
    partition_by: Sequence[str],
    fmt: str = "parquet",
    within: Column | None = None,
) -> None:
    """Delete the rows of one scope (a predicate over the table) and insert ``rows`` in its place.

    Every row of ``rows`` must satisfy ``scope``.  Rows outside the scope are kept, and a part of the scope that gets
    no new rows is emptied.  ``scope`` may be a function of the staged rows, for a scope that depends on them (such
    as their smallest timestamp): it then reads the staged rows instead of recomputing them.  If the scope is not a
    condition on partition columns, ``within`` should be one that all its rows fulfil: other partitions are not read.
    """
    with staged(rows, "update") as new:
        hit = F.coalesce(scope(new) if callable(scope) else scope, F.lit(False))
        near = (lambda table: table.where(within)) if within is not None else lambda table: table
        _replace(new, path, lambda table, how: table.where(hit if how == "left_semi" else ~hit), partition_by, fmt, near)


def replace_changed(rows: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Bring the table at ``path`` in line with ``rows``, which cover all its partitions in full.

    Only partitions whose rows differ are rewritten.  They are told by their number of rows and the sum of the rows'
    hashes, so neither side is shuffled to be compared."""
    with staged(rows, "replace") as new:
        def digests(table: DataFrame) -> DataFrame:
            total = F.sum(F.xxhash64(*new.columns).cast("decimal(20,0)"))
            return table.groupBy(*partition_by).agg(F.count("*").alias("rows"), total.alias("hashes"))

        changed = _partitions(digests(new).subtract(digests(read_table_at(rows.sparkSession, path, fmt, new.schema))), partition_by)
        if changed:
            _overwrite_partitions(_within(new, partition_by, changed), path, partition_by, fmt)


def compact_table(
    spark: SparkSession,
    path: str,
    partition_by: Sequence[str],
    small_bytes: int = 16 << 20,
    fmt: str = "parquet",
    schema=None,
) -> None:
    """Rewrite small files into fewer large ones; the rows are unchanged.

    Only partitions of several files that average less than ``small_bytes`` are read.  They are
    staged in the shared work folder and written back with dynamic partition overwrite;
    ``rebalance`` spreads a large partition over several files instead of one huge task."""
    current = read_table_at(spark, path, fmt, schema)
    files = current.select(*partition_by, "_metadata.file_path", "_metadata.file_size").distinct()
    sizes = files.groupBy(*partition_by).agg(F.count("*").alias("files"), F.avg("file_size").alias("bytes"))
    small = _partitions(sizes.where((F.col("files") > 1) & (F.col("bytes") < small_bytes)), partition_by)
    if small:
        with staged(_within(current, partition_by, small), "compact") as rows:
            _overwrite_partitions(rows, path, partition_by, fmt)


def replace_key_ranges(
    rows: DataFrame,
    path: str,
    scope: DataFrame,
    keys: Sequence[str],
    range_col: str,
    lo_col: str,
    partition_by: Sequence[str],
    fmt: str = "parquet",
    day_col: str | None = None,
) -> None:
    """Replace, for each scope row (``keys`` plus ``lo_col``), the stored rows of those keys
    with ``range_col >= lo_col`` by ``rows``.  Other keys and older rows are kept, and a day of the range that gets no
    new rows is emptied.

    Partitions before the lowest ``lo_col`` are not read: by ``range_col`` if that is a partition column, else by
    ``day_col``, the partition column with its date."""
    with staged(rows, "update") as new, staged(scope.select(*keys, F.col(lo_col).alias("_lo")), "scope") as low:
        first = low.agg(F.min("_lo")).first()[0]

        def near(table: DataFrame) -> DataFrame:
            if range_col in partition_by:
                return table.where(F.col(range_col) >= F.lit(first))
            return table.where(F.col(day_col) >= F.to_date(F.lit(first))) if day_col else table

        def stale(table: DataFrame, how: str) -> DataFrame:
            same = [F.col(f"c.{k}") == F.col(f"s.{k}") for k in keys]
            return table.alias("c").join(low.alias("s"), [*same, F.col(f"c.{range_col}") >= F.col("s._lo")], how)

        _replace(new, path, stale, partition_by, fmt, near)

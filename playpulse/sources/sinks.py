"""Writing tables: full replacement, touched-partition upsert and CSV export.

A replaced table keeps two copies in its folder.  A rebuild writes the one that
is not in use and marks it as the newest version when it is complete, so readers
have the old table until then, also after a failed rebuild.  The next rebuild
overwrites the older copy.

Plain Parquet has no MERGE, so an upsert rewrites only the partitions a batch
touches: the partitions its rows go to, plus the partitions where older
versions of its keys live (a correction can move an event to another date).
Finding those reads the key and partition columns of the stored table, and for
a small batch only of files whose bloom filter has one of its keys; all other
columns are read for touched partitions only.

The new partitions are first saved whole in a folder beside the copy in use,
then noted there, and only then swapped in.  If a job is lost in between, readers
take the noted partitions from the saved copy, and the next upsert finishes the
swap, so no stored row is lost.  A table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse.sources.tables import path_exists, read_or_empty


#: An upsert of at most so many keys looks them up by value, which skips files whose bloom filter has none of them.
LOOKED_UP_KEYS = 1000
_PARTITIONS = T.StructType([T.StructField("partition", T.DateType())])


def balanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by their table partition before a write, at a sensible size.

    The rebalance hint lets adaptive execution merge small partitions into
    one file and split a very large day across several tasks, so neither
    tiny files nor one huge writer task result.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def _partitioned(df: DataFrame, partition_by: Sequence[str], key: str | None) -> DataFrameWriter:
    """An overwriting writer that groups rows by partition and stores a bloom filter of ``key`` with every row group."""
    writer = balanced(df, partition_by).write.mode("overwrite")
    if key:
        writer = writer.option(f"parquet.bloom.filter.enabled#{key}", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
    return writer.partitionBy(*partition_by) if partition_by else writer


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _copies(spark: SparkSession, path: str) -> dict[str, int]:
    """The complete copies of a replaced table and their version numbers."""
    fs, hpath = _fs(spark, f"{path.rstrip('/')}/copy_*/_version_*")
    found = [str(status.getPath()).rsplit("/", 2) for status in fs.globStatus(hpath) or []]
    return {f"{path.rstrip('/')}/{copy}": int(mark.rsplit("_", 1)[1]) for _, copy, mark in found}


def in_use(spark: SparkSession, path: str) -> str:
    """Where the rows of the table at ``path`` lie: its newest complete copy, or ``path`` itself for plain Parquet."""
    copies = _copies(spark, path)
    if copies:
        return max(copies, key=copies.get)
    fs, started = _fs(spark, f"{path.rstrip('/')}/copy_*")
    # A first copy that was never completed holds no row yet.
    return f"{path.rstrip('/')}/no_copy" if fs.globStatus(started) else path


def mark(spark: SparkSession, folder: str, name: str) -> None:
    """Put an empty file, which readers of the table pass over, into its folder."""
    fs, hpath = _fs(spark, f"{folder}/_{name}")
    fs.create(hpath, True).close()


def has_mark(spark: SparkSession, folder: str, name: str) -> bool:
    return path_exists(spark, f"{folder}/_{name}")


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), key: str | None = None) -> str:
    """Rebuild a table in full and switch to it once it is complete; returns the folder of its rows.

    ``df`` may read from the table itself.  Upserts find rows faster by a column that is named as ``key``.
    """
    spark = df.sparkSession
    versions = _copies(spark, path)
    newest = max(versions.values(), default=0)
    copy = f"{path.rstrip('/')}/copy_{'ab'[(newest + 1) % 2]}"
    if _noted_partitions(spark, copy):
        # Left by a merge into this copy that was stopped before it was last replaced.
        _note_partitions(spark, copy, [])
    _partitioned(df, partition_by, key).parquet(copy)
    mark(spark, copy, f"version_{newest + 1}")
    return copy


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this library created earlier in the same run."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def partition_filter(col: str, values: list) -> Column:
    present = [v for v in values if v is not None]
    cond = F.col(col).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(col).isNull()
    return cond


def _saved(path: str) -> str:
    return f"{path.rstrip('/')}_saved"


def _all_fields(schema: T.StructType, partition_col: str) -> T.StructType:
    """The table's fields with its partition column, a date."""
    return schema if partition_col in schema.names else T.StructType([*schema.fields, T.StructField(partition_col, T.DateType())])


def _note_partitions(spark: SparkSession, path: str, values: list) -> None:
    """Say which saved partitions are still to be swapped in."""
    rows = spark.createDataFrame([(v,) for v in values], _PARTITIONS)
    rows.coalesce(1).write.mode("overwrite").parquet(f"{_saved(path)}/partitions")


def _noted_partitions(spark: SparkSession, path: str) -> list:
    noted = read_or_empty(spark, f"{_saved(path)}/partitions", _PARTITIONS)
    return [r["partition"] for r in noted.collect()]


def changed_partitions(spark: SparkSession, folder: str) -> list:
    """Partitions noted in ``folder`` by upserts since :func:`clear_changed`."""
    return [r["partition"] for r in read_or_empty(spark, folder, _PARTITIONS).distinct().collect()]


def clear_changed(spark: SparkSession, folder: str) -> None:
    """Empty the list of changed partitions, once all that derives from them is renewed."""
    spark.createDataFrame([], _PARTITIONS).write.mode("overwrite").parquet(folder)


def read_upserted(spark: SparkSession, path: str, schema: T.StructType, partition_col: str) -> DataFrame:
    """A table kept by :func:`upsert_partitions`, with its partition column; empty if absent."""
    fields = _all_fields(schema, partition_col)
    path = in_use(spark, path)
    stored = read_or_empty(spark, path, fields)
    noted = _noted_partitions(spark, path)
    if not noted:
        return stored
    others = stored.where(~F.coalesce(partition_filter(partition_col, noted), F.lit(False)))
    return others.unionByName(read_or_empty(spark, f"{_saved(path)}/rows", fields))


def swap_in_saved(spark: SparkSession, path: str, schema: T.StructType, partition_col: str, key: str | None = None) -> None:
    """Replace the noted partitions by their saved copies.  Repeating it changes nothing."""
    noted = _noted_partitions(spark, path)
    if not noted:
        return
    overwrite_partitions(read_or_empty(spark, f"{_saved(path)}/rows", _all_fields(schema, partition_col)), path, partition_col, noted, key)
    _note_partitions(spark, path, [])


def overwrite_partitions(rows: DataFrame, folder: str, partition_col: str, values: list, key: str | None = None) -> None:
    """Replace the partitions ``values`` in a folder by ``rows``; those that get no row become empty."""
    _partitioned(rows, [partition_col], key).option("partitionOverwriteMode", "dynamic").parquet(folder)
    # Dynamic overwrite leaves a partition as it is when no row goes there.
    filled = {r[0] for r in rows.select(partition_col).distinct().collect()}
    empty = rows.sparkSession.createDataFrame([], rows.drop(partition_col).schema)
    for value in values:
        if value not in filled:
            part = "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
            empty.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{partition_col}={part}")


def rows_of_keys(stored: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Stored rows with one of the distinct ``keys``; few keys are looked up by value, many are joined."""
    few = [r[0] for r in keys.limit(LOOKED_UP_KEYS + 1).collect()]
    return stored.where(F.col(key).isin(few)) if len(few) <= LOOKED_UP_KEYS else stored.join(keys, key, "left_semi")


def partitions_of_keys(stored: DataFrame, keys: DataFrame, key: str, partition_col: str) -> list:
    """Partitions that hold a row with one of the keys."""
    return [r[0] for r in rows_of_keys(stored.select(key, partition_col), keys, key).select(partition_col).distinct().collect()]


def upsert_partitions(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    schema: T.StructType,
    key: str,
    order: Sequence[Column],
    partition_col: str,
    deletes: DataFrame | None = None,
    base: DataFrame | None = None,
    changed: str | None = None,
) -> list:
    """Merge ``batch`` into the table at ``path``: one row per ``key``, best by ``order``.

    ``batch`` and the table have the columns of ``schema`` plus
    ``partition_col``; ``order`` ranks candidate rows (first is kept) and may
    use the column ``_from_batch`` (1 for batch rows, 0 for stored rows) to
    let the batch win ties.  Keys listed in ``deletes`` (a one-column frame)
    are removed from the table.  Where nothing is stored yet, the table starts
    from the rows of ``base``.  Returns the partition values that were touched,
    which are added to the list in the folder ``changed`` before the table changes,
    so that tables derived from it can be renewed also if this job is lost.

    The batch is read more than once, so callers pass a materialised one.
    """
    batch = batch.select(*_all_fields(schema, partition_col).names)

    def merged_with(current: DataFrame) -> DataFrame:
        candidates = current.select(*batch.columns).withColumn("_from_batch", F.lit(0)).unionByName(batch.withColumn("_from_batch", F.lit(1)))
        ranked = candidates.withColumn("_rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
        merged = ranked.where(F.col("_rank") == 1).drop("_rank", "_from_batch")
        return merged if deletes is None else merged.join(deletes.select(key).distinct(), key, "left_anti").select(*batch.columns)

    def note_changed(values: list) -> None:
        if changed and values:
            spark.createDataFrame([(v,) for v in values], _PARTITIONS).coalesce(1).write.mode("append").parquet(changed)

    current = in_use(spark, path)
    if not path_exists(spark, current):
        touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
        note_changed(touched)
        if touched or base is not None:
            replace_table(batch if base is None else merged_with(base), path, [partition_col], key)
        return touched

    swap_in_saved(spark, current, schema, partition_col, key)
    stored = read_or_empty(spark, current, _all_fields(schema, partition_col))
    # One row per touched partition (a calendar day): small enough for the driver.
    keys = batch.select(key) if deletes is None else batch.select(key).unionByName(deletes.select(key))
    touched = {r[0] for r in batch.select(partition_col).distinct().collect()}
    touched = list(touched.union(partitions_of_keys(stored, keys.distinct(), key, partition_col)))
    note_changed(touched)
    if touched:
        merged = merged_with(stored.where(partition_filter(partition_col, touched)))
        _partitioned(merged, [partition_col], None).parquet(f"{_saved(current)}/rows")
        _note_partitions(spark, current, touched)
        swap_in_saved(spark, current, schema, partition_col, key)
    return touched


def export_csv(spark: SparkSession, df: DataFrame, path: str, scratch_dir: str) -> str:
    """Write ``df`` as one CSV file at ``path`` with a header row and no index.

    Fields keep their edge spaces; fields with a comma, quote or line break are
    quoted, inner quotes doubled; NULL and empty text are an empty field, and
    times keep their microseconds.  The frame is
    gathered into one writer task, so use it for report-sized results.
    """
    parts = f"{scratch_dir.rstrip('/')}/csv-{uuid.uuid4().hex[:12]}"
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(parts)
    )
    fs, parts_path = _fs(spark, parts)
    jvm = spark.sparkContext._jvm
    files = [s.getPath() for s in fs.listStatus(parts_path) if s.getPath().getName().endswith(".csv")]
    target = jvm.org.apache.hadoop.fs.Path(path)
    if fs.exists(target):
        raise FileExistsError(path)
    if files:
        fs.rename(files[0], target)
    else:
        out = fs.create(target)
        out.write(bytearray(",".join(df.columns) + "\n", "utf-8"))
        out.close()
    remove_own_folder(spark, parts)
    return path


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a CSV written by :func:`export_csv` back with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )

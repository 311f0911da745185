"""Reading stored tables.

A folder of tables holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a directory of part files).  Readers always apply the
declared schema so a column's type never depends on the files found.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse.sources import schemas

LANDING = "event_messages"
RAW = "raw_game_events"
STAGING = "staged_game_events"
LOAD_STATE = "load_state"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder of part files, not a single file."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select exactly the declared columns, cast to their declared types.

    Columns the frame lacks become typed NULLs; extra columns are dropped.
    """
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_table(
    spark: SparkSession, path: str, schema: T.StructType | None = None, columns: list[str] | None = None
) -> DataFrame:
    """Scan a stored table; ``columns`` narrows the scan to what a query needs."""
    df = spark.read.parquet(path)
    if schema is not None:
        df = conform(df, schema)
    if columns:
        df = df.select(*columns)
    return df


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Like :func:`read_table`, but an absent or file-less table reads as an empty frame."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    try:
        return read_table(spark, path, schema)
    except AnalysisException:
        # No data file to take a schema from; a table that is really unreadable fails again.
        return conform(spark.read.schema(schema).parquet(path), schema)


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy work (JSON parsing) at least one partition per core.

    A few large input files yield fewer splits than the cluster has cores;
    only then are the rows redistributed.  Inputs that already have enough
    partitions pass through without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def spread_evenly(df: DataFrame) -> DataFrame:
    """Deal the rows evenly, over partitions whose number grows with the input.

    For rows that are kept and read several times.  A Parquet row group is read by
    one task however many splits its file has, so some splits may hold most rows.
    Stored text unpacks to several times its size, hence four partitions a split.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, 4 * df.rdd.getNumPartitions()))


def landing(spark: SparkSession, folder: str) -> DataFrame:
    """The landing messages, spread for parsing."""
    return spread(read_table(spark, table_path(folder, LANDING), schemas.LANDING_SCHEMA))


def raw_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, RAW), schemas.RAW_SCHEMA)


def staged_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, STAGING), schemas.STAGING_SCHEMA)


def load_state(spark: SparkSession, folder: str) -> DataFrame:
    return read_or_empty(spark, table_path(folder, LOAD_STATE), schemas.LOAD_STATE_SCHEMA)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Scan a database table in parallel ranges of a numeric column.

    Each of ``num_partitions`` tasks reads one stride of ``partition_column``
    (for example ``updated_at``), so the scan is spread over the executors
    instead of one connection.  Needs the database's JDBC driver.
    """
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )

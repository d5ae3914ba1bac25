"""Reading and writing layer tables as Parquet.

Partitioned tables are written with dynamic partition overwrite, so rewriting a
batch replaces exactly the partitions it touches and a rerun on the same input
leaves the same files' contents. Reads always pass the declared schema: a text
partition column such as ``event_date`` would otherwise come back as a date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partition_col: str | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as snappy Parquet; partitioned tables overwrite only their own partitions."""
    writer = df
    if partition_col:
        # Rows of one partition value meet in large files; adaptive execution splits a value that is too large for one task.
        writer = df.hint("rebalance", partition_col)
    w = writer.write.mode(mode).option("compression", "snappy")
    if partition_col:
        w = w.partitionBy(partition_col).option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table folder recursively with its declared schema and column order.

    A folder that does not exist gives a typed empty table; any other error is raised.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("recursiveFileLookup", "false").parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds the path; a path without a scheme lies on the cluster's default file system."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def write_and_read(spark: SparkSession, df: DataFrame, path: str, schema: StructType,
                   partition_col: str | None = None) -> DataFrame:
    """Persist a built table and hand back the stored copy (lineage ends at the files)."""
    write_table(df, path, partition_col)
    return read_table(spark, path, schema)


def in_partitions(df: DataFrame) -> DataFrame:
    """Deal the rows of a source to as many tasks as the setting ``spark.shopflow.inputPartitions`` says.

    A file written as one large row group is a single split, so decoding it runs in
    one task. Set a number for such inputs; without it they are decoded as read.
    """
    partitions = df.sparkSession.conf.get("spark.shopflow.inputPartitions", None)
    return df.repartition(int(partitions)) if partitions else df

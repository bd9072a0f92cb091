"""Parquet and JDBC tables with declared schemas.

A table lives at ``{tables_dir}/{name}.parquet`` (a file or a folder of
files).  Reads always pass the declared schema, so no job infers types and
Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkpulse import schemas


def register_views(spark: SparkSession, tables_dir: str, names=None) -> list[str]:
    """Bind each table under its own name as a temporary view, for SQL over the folder."""
    names = list(names or schemas.TABLES)
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return names


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def _file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, whatever its scheme."""
    sc = spark.sparkContext
    return sc._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(sc._jsc.hadoopConfiguration())


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    files, folder = _file_system(spark, path), spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []


def stream_source_path(spark: SparkSession, path: str) -> str:
    """Path for a file stream source over ``path``.

    A file stream source lists a folder.  A single file is named by a glob
    that matches only that file (its last character in brackets).
    """
    if _file_system(spark, path).getFileStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source_path(spark, path))


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` over the table at ``path`` and return the stored rows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """JDBC scan; with a partition column it reads in ``num_partitions`` parallel ranges."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def overwrite_jdbc(df: DataFrame, url: str, table: str, properties: dict,
                   column_types: str | None = None) -> None:
    """Replace a JDBC table's rows, keeping the table and its keys (truncate, not drop)."""
    writer = df.write.option("truncate", "true")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, mode="overwrite", properties=properties)

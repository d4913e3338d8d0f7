"""Streaming sources for the film tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from filmloom import schemas
from filmloom.location import Location, input_files
from filmloom.operators.parallelism import repartition_small_table
from filmloom.sources.tables import read_table, table_path


def watch_folder(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, using the named table's declared schema."""
    reader = spark.readStream.schema(schemas.to_ddl(schemas.TABLE_SCHEMAS[table_name]))
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(folder)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    inbox: str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay a stored table in approximately `num_batches` micro-batches to backfill a live table.

    A table with enough files is streamed in place. Otherwise its rows are split into staging files under `inbox`,
    unmodified and not ordered by time. Existing staging files are reused so that an interrupted replay can resume.
    """
    df = read_table(spark, data_dir, table_name)
    folder = (
        table_path(data_dir, table_name)
        if len(input_files(df)) >= num_batches
        else _split_into_files(df, inbox, num_batches)
    )
    num_files = len(input_files(spark.read.schema(df.schema).parquet(folder)))
    return watch_folder(spark, folder, table_name, max(1, num_files // num_batches))


def _split_into_files(df: DataFrame, inbox: str, num_splits: int) -> str:
    spark = df.sparkSession
    for name in Location(spark, inbox).names():
        if Location(spark, f"{inbox}/{name}/_complete").exists():
            return f"{inbox}/{name}"
    folder = f"{inbox}/{uuid.uuid4().hex}"
    split_df = repartition_small_table(df).withColumn(
        "share", monotonically_increasing_id() % num_splits
    )
    split_df.write.partitionBy("share").parquet(folder)
    if not any(name.startswith("share=") for name in Location(spark, folder).names()):
        # Write an empty file to trigger one micro-batch, so that the empty table is still published.
        df.write.parquet(f"{folder}/share=0")
    Location(spark, f"{folder}/_complete").make_empty_file()
    return folder

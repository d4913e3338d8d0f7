"""Readers and writers for the Parquet tables in a data directory, each stored as `<name>.parquet`."""

from collections.abc import Callable, Sequence
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from filmloom import schemas
from filmloom.functions.columns import quoted
from filmloom.location import input_files, validate_output_path

Condition = Column | str | Callable[[DataFrame], Column]

# Maps each DataFrame returned by `nan_to_null` to its source DataFrame.
_SOURCE_DATAFRAMES: WeakKeyDictionary[DataFrame, DataFrame] = WeakKeyDictionary()


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using the schema declared in `schemas.TABLE_SCHEMAS`."""
    reader = spark.read.schema(schemas.to_ddl(schemas.TABLE_SCHEMAS[name]))
    return nan_to_null(reader.parquet(table_path(data_dir, name)))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the film catalog, the input to most analyses."""
    return read_table(spark, data_dir, "film_catalog")


def read_with_stored_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using the schema in its Parquet files, for jobs that validate or adapt to that schema."""
    return nan_to_null(spark.read.parquet(table_path(data_dir, name)))


def create_fetch_requests(spark: SparkSession, film_ids: Sequence[int]) -> DataFrame:
    """Build the extraction input table from film ids, assigning request ids in list order."""
    requests = {"request_id": range(1, len(film_ids) + 1), "film_id": film_ids}
    return spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.int64()) for name, values in requests.items()}
        )
    )


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `<folder>/<name>.parquet` in overwrite mode and return a DataFrame backed by the written files."""
    path = validate_output_path(df.sparkSession, folder, f"{name}.parquet")
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns. All operators in this package expect missing values to be null."""
    normalized_df = df.withColumns(
        {name: expr(f"nanvl({quoted(name)}, null)") for name in _get_double_columns(df)}
    )
    _SOURCE_DATAFRAMES[normalized_df] = df
    return normalized_df


def filtered(df: DataFrame, condition: Condition) -> DataFrame:
    """Filter like `where`, with predicate pushdown on double columns if `df` comes directly from a table reader.

    Spark can't push a filter through `nan_to_null`, so the predicate is applied both before and after the conversion.
    A predicate that can match null is only applied afterwards, because pushing it down would wrongly drop NaN rows.
    """

    def resolve_condition(input_df: DataFrame) -> Column | str:
        return condition if isinstance(condition, Column | str) else condition(input_df)

    def apply_filter(input_df: DataFrame) -> DataFrame:
        return input_df.filter(resolve_condition(input_df))

    source_df = _SOURCE_DATAFRAMES.get(df)
    condition_text = str(resolve_condition(df)).lower()
    filter_columns = [
        name for name in _get_double_columns(df) if name.lower() in condition_text
    ]
    if source_df is None or not filter_columns or not len(input_files(source_df)):
        return apply_filter(df)
    try:
        # Spark prunes the scan for a provably false predicate, so no input files means it never matches null.
        if any(
            len(
                input_files(
                    apply_filter(source_df.withColumn(name, lit(None).cast("double")))
                )
            )
            for name in filter_columns
        ):
            return apply_filter(df)
    except (
        AnalysisException
    ):  # The condition uses columns bound to `df` rather than column names.
        return apply_filter(df)
    return apply_filter(nan_to_null(apply_filter(source_df)))


def _get_double_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == "double"]

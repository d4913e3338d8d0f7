"""Write tables as standard UTF-8 CSV with a header row, and read the same values back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType, MapType, StructType

from filmloom.functions.columns import quoted
from filmloom.location import validate_output_path, require_input

# Spark's defaults escape quotes with a backslash and trim values, which other tools don't expect.
CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def nested_to_json(df: DataFrame) -> DataFrame:
    """Serialize array, map and struct columns to JSON strings, which the cleaning step also accepts."""
    nested_columns = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, ArrayType | MapType | StructType)
    ]
    return df.withColumns({name: to_json(quoted(name)) for name in nested_columns})


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Write `df` to `<folder>/<name>` as one CSV file per task, each with a header, and return that path.

    Existing output at that path is overwritten. Nothing else in the folder is modified.
    """
    path = validate_output_path(df.sparkSession, folder, name)
    nested_to_json(df).write.options(**CSV_OPTIONS).csv(
        path, mode="overwrite", header=True
    )
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`. Only empty fields become null, so a title like `NA` is preserved.

    For files from other tools, whose headers may differ from file to file, see `saved_files`.
    """
    require_input(spark, path)
    reader = spark.read.options(**CSV_OPTIONS, enforceSchema=False)
    return reader.csv(path, schema=schema, header=True, multiLine=True, mode="FAILFAST")


def write_and_read_back(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `df` as CSV and read it back, with nested values as JSON strings."""
    serialized_df = nested_to_json(df)
    return read_csv(
        df.sparkSession, write_csv(serialized_df, folder, name), serialized_df.schema
    )

"""Building small tables, and comparing results. All films and people in the tests are made up."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmloom import schemas
from filmloom.operators import joins
from filmloom.session import settings


@contextmanager
def treated_as_large(spark: SparkSession) -> Iterator[None]:
    """Treat a few rows the way a cluster treats many: several slices, no automatic broadcasts, salted keys."""
    large = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "5",
    }
    with settings(spark, large), mock.patch.multiple(
        joins, HOT_IN_LOOKUP=8, HOT_IN_PAIRING=2
    ):
        yield


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Rows in the layout of a stored table; columns that a row doesn't name are null."""
    return pa.Table.from_pylist(
        list(rows),
        to_arrow_schema(
            StructType.fromDDL(schemas.to_ddl(schemas.TABLE_SCHEMAS[name]))
        ),
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_catalog_df(spark: SparkSession, films: Iterable[dict]) -> DataFrame:
    """A catalogue whose films get ids from 1 and a title, unless they bring their own."""
    return table(
        spark,
        "film_catalog",
        ({"id": n, "title": f"Film {n}", **film} for n, film in enumerate(films, 1)),
    )


def write_data_dir(folder: Path, **tables: Iterable[dict]) -> Path:
    """A complete data folder, in which the tables that aren't given are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def collect_rows(result: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in result.collect()]


def collect_sorted_values(result: DataFrame, *columns: str) -> list[tuple]:
    """The named columns of every row, sorted with nulls first."""
    rows = map(tuple, result.select(*columns or result.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as database:
        for name in schemas.TABLE_SCHEMAS:
            database.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        return database.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: Path, slack: float = 1e-9
) -> None:
    expected = run_sql(sql, data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(collect_rows(result), expected.to_pylist(), slack)


def assert_same_rows(
    actual: list[dict], expected: list[dict], slack: float = 1e-9
) -> None:
    """The same rows in any order. Doubles may differ in their last digits, or by `slack`."""

    def identity(row: dict) -> str:
        return repr([value for value in row.values() if not isinstance(value, float)])

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for found, wanted in zip(
        sorted(actual, key=identity), sorted(expected, key=identity)
    ):
        wrong = {
            name: (found[name], value)
            for name, value in wanted.items()
            if not _values_match(found[name], value, slack)
        }
        assert not wrong, f"{wrong} in {found}"


def _values_match(found: object, wanted: object, slack: float) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=slack)
    return found == wanted

"""Helpers for building small test corpora. All texts are synthetic, generated from random syllables."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXTS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing wh sh ly".split(),
    "de": "sch ung ein keit lich ver ü ä ß tz pf ach be".split(),
    "fr": "eau é è oi ment que ç aux elle ou tre ier".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "a\u00a0b\u2003c\x1fd\x85e",
    "\x00 \x00",
    "😀 שלום 漢字",
]

# Names that collide with the operators' output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    score lang_pred guess removed_spans kept_bytes shortened _spans _doc_id _variant variant offset content kept size
    component weight target rate copy _key _copies contaminated item_id _document _verdict words start key host path
    verdict rule possible payload digest place n_words anomaly good a.b
""".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"w{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = TEXTS_SCHEMA,
    clashing: bool = False,
) -> DataFrame:
    """Create a three-partition DataFrame; `clashing` adds any missing `CONFLICTING_COLUMNS`, set to "mine"."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    extra_columns = [
        lit("mine").alias(name)
        for name in CONFLICTING_COLUMNS
        if clashing and name not in arrow_schema.names
    ]
    return df.repartition(3).select("*", *extra_columns)


def data_dir(directory: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(directory / f"{name}.parquet"))
    return str(directory)


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the DataFrame and return the total uncompressed size of the shuffles in its own physical plan."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan().executedPlan())

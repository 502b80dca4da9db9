"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    "row",
    "rows",
    "results",
    "count",
    "copies",
    "copy",
    "size",
    "score",
    "class_id",
    "position",
    "order",
    "slice",
    "offset",
    "term",
    "n_hit",
    "kept",
    "odd.name",
)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a DataFrame from tuples, coalesced to at most three partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def words(count: int, seed: int) -> list[str]:
    """Generate words from a vocabulary large enough that different seeds share no phrases."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def make_text(word_count: int, seed: int) -> str:
    return " ".join(words(word_count, seed))


def replace_words(text: str, *positions: int) -> str:
    """Replace the word at each given position with a new token."""
    return " ".join(
        f"new{i}" if i in positions else word for i, word in enumerate(text.split())
    )

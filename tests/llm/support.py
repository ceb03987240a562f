"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally and that could collide with a caller's columns.
CONFLICTING_COLUMNS = (
    "doc",
    "variant",
    "start",
    "leaf",
    "owner",
    "host",
    "words",
    "row",
    "fields",
    "found_doc",
    "a.b",
)

_ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema_ddl: str = "doc_id long, text string",
) -> DataFrame:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, schema_ddl.split(","))
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def generate_words(count: int, seed: object, vocab_size: int = 5000) -> list[str]:
    """Generate `count` pronounceable pseudo-words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiouéäo"]
    word_ids = (rng.randrange(vocab_size) for _ in range(count))
    return [
        syllables[word_id % 72] + syllables[word_id // 72 % 72] for word_id in word_ids
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

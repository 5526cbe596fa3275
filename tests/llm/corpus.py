"""Helpers for building small test corpora. All texts here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhall.llm.tables import SCHEMAS
from tallyhall.sources.schemas import table_path
from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    """key version count rank id line tokens seed digest size votes kept data start
    part _part _before _rank _turn _place _key _number unwanted row weight turn language
    page""".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "\0",
    "é😀 ü ß",
    "a\nb\n\na\n",
    "$" * 30,
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from (doc_id, text[, lang, source]) rows, adding conflicting columns."""
    docs = make_df(spark, SCHEMAS["documents"], rows)
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its doc_id."""
    return documents(spark, enumerate(texts))


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate `num_words` random words of two to seven letters, grouped into sentences."""
    rng = random.Random(seed)
    words = [_generate_word(rng.randrange(vocabulary)) for _ in range(num_words)]
    return " ".join(
        word + "." * (position % 12 == 11) for position, word in enumerate(words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "zz") -> str:
    """Replace the word at each given position with `prefix` followed by that position."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def read_sample_rows(folder: str, table: str) -> list[dict]:
    """Read all rows of a sample table as dicts."""
    return pq.read_table(table_path(folder, table)).to_pylist()


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def _generate_word(seed: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choices("abcdefghijklmnopqrstuvwxy", k=rng.randint(2, 7)))

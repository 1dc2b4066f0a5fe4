"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_dataframe, get_fixture_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "12 34 !?",
    "Ünïcode 日本語 😀 x\u0000y",
    "x" * 70_000,
]


def make_random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Return a text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    )


def make_tokenizer_edge_cases(count: int) -> list[str]:
    """Return short texts mixing whitespace variants, punctuation, combining marks, scripts and contractions."""
    parts = [
        *"    \n\t\r..,,'aZé7٣!😀日Σİ",
        "\u00a0",
        "\u2003",
        "\u0301",
        "\x1c",
        "\x85",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    return ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(count)]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_dataframe(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return df.withColumns({name: lit("clash") for name in names})


def load_fixture_rows(scale: str, table: str) -> list[dict]:
    """Read a shared fixture table as a list of dicts."""
    return pq.read_table(f"{get_fixture_dir(scale)}/{table}.parquet").to_pylist()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def get_shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = words_of(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
        if words
    }


def find_similar_pairs(
    sets: Mapping[int, set], threshold_pct: int
) -> list[tuple[int, int, int, int]]:
    """Return the pairs with Jaccard similarity of at least ``threshold_pct``, with intersection and union sizes."""
    pairs = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2))
    candidates = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in pairs
        if overlap
    )
    return [pair for pair in candidates if 100 * pair[2] >= threshold_pct * pair[3]]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b, *_ in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}

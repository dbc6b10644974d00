"""Synthetic documents and helpers for testing the text operators."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's  they'll we've \x1c\x85  x\n\n\ty  ",
    "Größe ÉTÉ é ́ ΟΔΟΣ İ 漢字かな 🙂👩‍👩‍👧 ١٢٣ \x00 <|endoftext|>",
    "a" * 3001 + " " * 500 + "ab" * 700 + "!" * 999,
]

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]

# Names that the operators use for their intermediate and output columns.
_CONFLICTING_COLUMNS = (
    "a b bucket component_id count distance host ids kept label length n_tokens n_words node offset path paths "
    "piece position rank score seed sequence_id spans start toxic verdict words _salt _slice"
).split()


def generate_words(seed: int, count: int) -> list[str]:
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, count: int) -> str:
    """Generate one line of ``count`` space-separated synthetic words."""
    return " ".join(generate_words(seed, count))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(
        [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in rows],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns, or require quoting."""
    return df.withColumns(
        {
            name: lit("extra")
            for name in [*_CONFLICTING_COLUMNS, "odd.name"]
            if name not in df.columns
        }
    )


def replace_random_words(words: list[str], seed: int, count: int) -> list[str]:
    """Return a copy of ``words`` with ``count`` randomly chosen words replaced."""
    positions = set(random.Random(seed).sample(range(len(words)), count))
    return [
        f"edit{seed}" if position in positions else word
        for position, word in enumerate(words)
    ]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}

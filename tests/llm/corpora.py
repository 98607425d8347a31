"""Small synthetic corpora and reference implementations shared across tests."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.session import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t",
    "!!! ???",
    "a",
    "\0\0 x\0y",
    "İstanbul ÄÖÜ ß 漢字 😀\ufeff",
    "12 34",
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row row_id rank node other root digest signature load tile side block anchor start end length lot lane "
    "source text_hash segment term matches count kept removed keep score shard slot secrets license dice "
    "class_id n_links safe ids"
).split()


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = "ta ke mi so lu ré na vo pi du".split(),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for edit_index, position in enumerate(rng.sample(range(len(words)), num_edits)):
        words[position] = f"new{seed}x{edit_index}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) tuples, preserving their order."""
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    return create_small_dataframe(
        spark, records, "doc_id BIGINT, text STRING"
    ).coalesce(num_partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("theirs") for name in [*CLASHING_COLUMNS, "a.b c"]}
        | {"nothing": F.lit(None)}
    )


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_components(
    ids: Sequence[int | None], adjacency: Sequence[Sequence[bool]]
) -> list[tuple]:
    """Return (ID, minimum ID in the connected component, degree, is representative) for each node."""
    result = []
    for node, node_id in enumerate(ids):
        visited, frontier = {node}, {node}
        while frontier:
            frontier = {
                dst
                for src in frontier
                for dst, has_edge in enumerate(adjacency[src])
                if has_edge
            } - visited
            visited |= frontier
        root = min(visited, key=lambda i: (ids[i] is None, ids[i] or 0, i))
        result.append(
            (
                node_id,
                ids[root],
                sum(adjacency[node]) - adjacency[node][node],
                root == node,
            )
        )
    return result

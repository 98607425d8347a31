"""Detect and drop documents that contain benchmark items, using phrase search over a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.llm.expressions import gaps_between
from dockcast.llm.frames import stored, unpacked, row_struct
from dockcast.llm.phrase_index import PhraseIndex, text_hash


def score_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Measure how much each row of ``docs_df`` overlaps the items of ``benchmark`` (``item_id``, ``text``).

    A word is a hit if it is part of a match of ``window`` consecutive words of an item; shorter items must
    match in full. ``slop`` is the number of inserted words allowed per match. A document is ``contaminated``
    if it has any hits and they cover at least ``min_percent`` of its words. The result has the columns of
    ``PhraseIndex.search`` plus ``n_hit``, ``item_ids`` and ``contaminated``.

    Null and empty texts in either input have no words. Rows with null or duplicate ids are scored independently,
    and duplicate items count once. An item with a null id produces hits but is omitted from ``item_ids``. Extra
    columns are ignored. An empty ``docs_df`` yields no rows, and an empty ``benchmark`` yields no hits.
    """
    matches_df = PhraseIndex.build(docs_df).search(benchmark, window, slop)
    unmatched_spans = gaps_between(F.col("matches"), F.col("n_words").cast("int"))
    n_hit = F.aggregate(
        unmatched_spans,
        F.col("n_words"),
        lambda acc, gap: acc - (gap["end"] - gap["start"]),
    )
    item_ids = F.sort_array(
        F.array_distinct(F.array_compact(F.col("matches")["item_id"]))
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )
    return matches_df.withColumns({"n_hit": n_hit, "item_ids": item_ids}).withColumn(
        "contaminated", is_contaminated
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, **rule: int
) -> DataFrame:
    """Drop the rows that ``score_contamination`` flags with the ``rule`` options, preserving all columns."""
    contaminated_df = (
        score_contamination(docs_df, benchmark, **rule)
        .filter("contaminated")
        .select("doc_id", "text_hash")
        .distinct()
    )
    hashed_df = docs_df.select(row_struct(docs_df), text_hash().alias("own_hash"))
    join_condition = F.col("row")["doc_id"].eqNullSafe(F.col("doc_id")) & (
        F.col("own_hash") == F.col("text_hash")
    )
    return unpacked(
        hashed_df.join(stored(contaminated_df, "contaminated"), join_condition, "anti")
    )

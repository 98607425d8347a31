"""Named queries that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm import packing
from dockcast.llm.decontamination import score_contamination
from dockcast.llm.embeddings import near_duplicate_vectors
from dockcast.llm.language import LanguageModel
from dockcast.llm.licenses import find_licenses
from dockcast.llm.near_duplicates import near_duplicate_classes
from dockcast.llm.quality import QualityModel
from dockcast.llm.repeats import remove_repeats
from dockcast.llm.secret_scan import PATTERNS, find_secrets
from dockcast.llm.sharding import shuffle_into_shards
from dockcast.llm.tables import load_table
from dockcast.operators.planning import ensure_min_partitions

TOXIC, JUNK, CLEAN = 0, 1, 2
# Assumes that keeping a bad document costs twice as much as dropping a clean one.
MIN_CLEAN_PROBABILITY = 2 / 3
SHARDS = 40
_RECORD_HEADER_BYTES = 16


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a quality model on ``labels``, mapped to three grades: toxic (regardless of quality), junk and clean."""
    quality = F.col("quality")
    grade = (
        F.when(F.col("toxic") == 1, TOXIC)
        .when(quality == 0, JUNK)
        .when(quality == 1, CLEAN)
    )
    ratings = load_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return QualityModel.fit(load_table(spark, data_dir, "documents"), ratings)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and ``keep`` flag."""
    graded = fit_quality_model(spark, data_dir).grade(
        _load_documents(spark, data_dir), CLEAN, MIN_CLEAN_PROBABILITY
    )
    return graded.select("doc_id", "expected_grade", "tail_probability", "keep")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and a hash of the remaining text."""
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint")
    return remove_repeats(_load_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 13-grams, and whether it is contaminated."""
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return score_contamination(
        _load_documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license, its Dice coefficient, and all declared licenses."""
    matches = find_licenses(load_table(spark, data_dir, "documents"))
    return matches.select(
        "doc_id",
        "license",
        "dice",
        F.array_join("licenses.license", ",").alias("licenses"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle uniformly into 40 shards of equal row count and return each document's position, size and checksum."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(load_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + _RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk with a checksum of its token ids and its position in a 2048-token sequence."""
    chunks = packing.tokenize_and_chunk(
        _load_documents(spark, data_dir), packing.default_tokenizer()
    )
    return packing.pack_best_fit(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with a quarter of the documents held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = LanguageModel.fit(
        load_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = model.identify(_load_documents(spark, data_dir))
    return predictions.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and neighbor count (Jaccard >= 0.8 on five-word shingles)."""
    return near_duplicate_classes(_load_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links", "kept"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count and connected component (cosine similarity >= 0.95)."""
    vectors = load_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return near_duplicate_vectors(vectors).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a hash of the known-pattern secret matches, plus the spans of all secrets."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    known_kinds = [pattern.kind for pattern in PATTERNS]
    return find_secrets(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )

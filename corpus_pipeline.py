"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. The first stage drops null and blank texts, and the
second drops duplicate rows; see the underlying operators for how other edge cases are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm import packing, queries
from dockcast.llm.decontamination import drop_contaminated
from dockcast.llm.frames import unpacked, row_struct, with_struct_fields
from dockcast.llm.near_duplicates import drop_near_duplicates
from dockcast.llm.secret_scan import redacted, secret_spans
from dockcast.llm.tables import load_table
from dockcast.operators.planning import ensure_min_partitions
from dockcast.scratch import new_scratch_path, scratch_scope


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as junk or toxic by a quality classifier trained on the ``labels`` table."""
    return queries.fit_quality_model(spark, sf_dir).select(
        docs, queries.CLEAN, queries.MIN_CLEAN_PROBABILITY
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the content overlaps the ``benchmark`` table."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, and recompute ``n_chars`` where the text changed."""
    row, text = F.col("row"), F.col("row")["text"]
    rows = with_struct_fields(
        docs.select(row_struct(docs)),
        F.struct(redacted(text, secret_spans(text)).alias("safe")),
    )
    redacted_row = row.withField("text", F.col("safe"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars",
            F.length("safe").cast(rows.schema["row"].dataType["n_chars"].dataType),
        )
    return unpacked(
        rows.select(
            F.when(F.col("safe") != text, redacted_row).otherwise(row).alias("row")
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, checksum each chunk's ``ids``, and assign it a position in a sequence.

    ``packing.assemble_sequences`` concatenates the chunks into the arrays used for training.
    """
    chunks = packing.tokenize_and_chunk(docs, packing.default_tokenizer())
    return packing.pack_best_fit(chunks.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_classifier", keep_clean),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, ensure_min_partitions(docs), sf_dir).write.parquet(
                path, compression="zstd"
            )
        docs = spark.read.parquet(path)
    return docs

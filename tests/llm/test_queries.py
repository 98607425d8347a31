"""Tests for the named queries and the corpus pipeline on sample, edge-case and empty tables."""

import hashlib
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from dockcast.llm import queries, queries_sql
from dockcast.llm.__main__ import main
from dockcast.llm.frames import stored
from dockcast.llm.tables import load_table
from tests.building import write_table
from tests.comparing import assert_matches_sql, physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_packing import get_contiguous_bin_fills, reference_token_ids
from tests.llm.test_secret_scan import reference_secret_spans

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
}


def table(data_dir, name="documents"):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def join_with_documents(result, data_dir):
    return result.toPandas().merge(
        table(data_dir), how="right", on="doc_id", validate="one_to_one"
    )


def write_tables(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "repeated_passages",
        "benchmark_overlap",
        "similar_documents",
        "similar_embeddings",
    ],
)
def test_query_matches_reference_sql(spark, small_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, small_dir),
        small_dir,
        getattr(queries_sql, name.upper()),
    )


@pytest.mark.parametrize(
    "query",
    [queries.declared_licenses, queries.shuffled_shards, queries.leaked_secrets],
)
def test_scans_and_sharding_avoid_python_udfs_and_rdds(spark, small_dir, query):
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD", physical_plan(query(spark, small_dir))
    )


def test_quality_model_generalizes_to_unseen_corpus(spark, small_dir, medium_dir):
    graded_df = queries.fit_quality_model(spark, medium_dir).grade(
        load_table(spark, small_dir, "documents"), queries.CLEAN
    )
    rows = graded_df.toPandas().merge(table(small_dir, "labels"))
    unseen = rows[
        ~rows.text.isin(table(medium_dir).merge(table(medium_dir, "labels")).text)
    ]
    assert unseen.query("quality == 1 and toxic == 0").keep.mean() > 0.95
    assert unseen.query("quality == 0").keep.mean() < 0.1


def test_quality_grades_classify_held_out_documents(spark, tmp_path):
    data_dir = Path(os.environ["TEST_DATA_DIR"], "sf0.1")
    labelled = table(data_dir).merge(table(data_dir, "labels")).drop_duplicates("text")
    train, held_out = labelled[::2], labelled[1::2]
    labelled[["doc_id", "text"]].to_parquet(tmp_path / "documents.parquet", index=False)
    train[["doc_id", "quality", "toxic"]].to_parquet(
        tmp_path / "labels.parquet", index=False
    )

    rows = queries.quality_grades(spark, str(tmp_path)).toPandas().merge(held_out)
    assert rows.query("toxic == 1").keep.mean() < 0.01
    assert rows.query("quality == 0").keep.mean() < 0.1
    assert rows.query("quality == 1 and toxic == 0").keep.mean() > 0.99


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    rows = join_with_documents(
        queries.predicted_languages(spark, medium_dir), medium_dir
    )
    assert list(rows.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in rows.doc_id
    ]
    assert (rows.lang_pred == rows.lang)[
        rows.held_out
    ].mean() > 0.98 and rows.score.between(0, 1).all()


def test_detects_all_license_declarations(spark, medium_dir):
    rows = join_with_documents(queries.declared_licenses(spark, medium_dir), medium_dir)
    assert list(rows.license.notna()) == list(
        rows.text.str.contains("License|rights reserved")
    )


def test_cli_writes_shards_with_size_and_checksum(spark, small_dir, tmp_path):
    main(["shuffled_shards", "--data", small_dir, "--out", f"{tmp_path}/out"])
    rows = join_with_documents(spark.read.parquet(f"{tmp_path}/out"), small_dir)
    text_bytes = rows.text.str.encode("utf-8")
    assert list(rows["size"]) == list(text_bytes.map(len) + 16) and list(
        rows.text_crc32
    ) == list(text_bytes.map(zlib.crc32))
    assert sorted(rows.slot * 40 + rows.shard) == list(range(len(rows)))


def test_packing_preserves_tokens_with_minimal_padding(spark, small_dir):
    pieces = queries.packed_pieces(spark, small_dir).collect()
    token_ids = {
        row.doc_id: np.array([*reference_token_ids(row.text), 0], "<u4")
        for row in table(small_dir).itertuples()
    }
    assert all(
        p.ids_crc32 == zlib.crc32(token_ids[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
    fills = get_contiguous_bin_fills(
        (p.sequence_id, p.offset, p.length) for p in pieces
    )
    assert (
        sum(fills) == sum(map(len, token_ids.values()))
        and max(fills) <= 2048
        and len(fills) < sum(fills) / 2048 + 2
    )


def test_leaked_secrets_reports_spans_hash_and_counts(spark, medium_dir):
    for row in join_with_documents(
        queries.leaked_secrets(spark, medium_dir), medium_dir
    ).itertuples():
        spans = [
            f"{kind}:{start}:{end}"
            for start, end, kind, _ in reference_secret_spans(row.text)
        ]
        base_spans = ",".join(span for span in spans if not span.startswith("entropy"))
        assert (row.spans, row.base_sha256) == (
            ",".join(spans),
            hashlib.sha256(base_spans.encode()).hexdigest(),
        )
        assert [row.n_assign, row.n_access, row.n_hex] == [
            base_spans.count(kind) for kind in ("assign", "access", "hex")
        ]


def test_pipeline_applies_all_stages(spark, tmp_path):
    # The toxic term and the password are synthetic test data.
    clean = [generate_text(n, 120) for n in range(40)]
    low_quality, toxic = (
        [generate_text(n, 120).replace(" ", marker, 20) for n in range(100, 130)]
        for marker in ("$$$ ", " dunce ")
    )
    benchmark_text = generate_text(900, 20)
    secret_text = f"{generate_text(901, 120)} password=hunter22"
    injected = [
        clean[0],
        apply_random_edits(clean[1], 0, 1),
        f"{generate_text(902, 100)} {benchmark_text}",
        secret_text,
        low_quality[0],
        toxic[0],
        None,
        "",
    ]
    rows = [
        *enumerate(clean + low_quality + toxic + injected),
        (2, clean[2]),
        (None, generate_text(903, 3000)),
    ]
    labels = [(n, int(not 40 <= n < 70), int(n >= 70)) for n in range(100)] + [
        (None, 0, 0),
        (3, None, None),
    ]
    data_dir = write_tables(
        tmp_path,
        documents=rows,
        labels=labels,
        benchmark=[(0, benchmark_text), (1, None)],
    )

    token_ids = {}
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("piece").collect():
        token_ids.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    expected_texts = dict(enumerate(clean)) | {
        103: re.sub("hunter22", "[REDACTED]", secret_text),
        None: generate_text(903, 3000),
    }
    assert token_ids == {
        doc_id: [*reference_token_ids(text), 0]
        for doc_id, text in expected_texts.items()
    }


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_and_retained_edge_case_rows(
    spark, tmp_path, name, stage
):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] + [
        (1, generate_text(1, 50_000))
    ] * 2
    docs_df = stored(
        with_clashing_columns(documents(spark, rows)).drop("nothing"), "odd"
    )
    result = stage(spark, docs_df, write_tables(tmp_path))
    assert result.dtypes == docs_df.dtypes and Counter() < Counter(
        result.collect()
    ) <= Counter(docs_df.collect())


def test_redaction_updates_length_of_changed_texts_only(spark, tmp_path):
    # The token is synthetic test data.
    data_dir = write_tables(
        tmp_path,
        documents=[(1, "é token: abcxyz", "en", "a", 15), (2, "plain", None, None, 99)],
    )
    result = corpus_pipeline.redact_secrets(
        spark, load_table(spark, data_dir, "documents"), data_dir
    )
    assert sorted(result.collect()) == [
        (1, "é token: [REDACTED]", "en", "a", 19),
        (2, "plain", None, None, 99),
    ]

"""Tests for the corpus jobs and pipeline on the sample tables."""

import math
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tablelearn.llm import duckdb_sql, jobs, tables
from tablelearn.llm.__main__ import main
from tablelearn.llm.near_dedup import drop_near_duplicates
from tablelearn.llm.sketches import SimilarityConfig
from tablelearn.llm.tokenization import resolve_tokenizer_path
from tablelearn.sources.tables import read_table
from tests import datasets
from tests.llm.corpus import EDGE_CASE_ROWS, held_out_rows, words
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_query_plan,
    run_sql,
    values,
)


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.exact_duplicates, duckdb_sql.EXACT_DUPLICATES_SQL),
        (jobs.near_duplicates, duckdb_sql.NEAR_DUPLICATES_SQL),
        (jobs.rule_verdicts, duckdb_sql.QUALITY_RULES_SQL),
    ],
    ids=["exact", "near", "rules"],
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(
    "job, table, truth, prediction, floor",
    [
        (jobs.quality_scores, "labels", "quality", "predicted", 0.97),
        (jobs.toxicity_scores, "labels", "toxic", "predicted", 0.92),
        (jobs.languages, "documents", "lang", "lang_pred", 0.98),
    ],
)
def test_models_meet_held_out_accuracy_without_label_leakage(
    spark, data_dir, tmp_path, job, table, truth, prediction, floor
):
    for name, corrupt_labels in {
        "documents": lambda rows: {"lang": "xx"},
        "labels": lambda rows: 1 - rows,
    }.items():
        rows = pd.read_parquet(f"{data_dir}/{name}.parquet")
        is_held_out = rows.doc_id.map(
            lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
        )
        if name == table:
            rows[truth] = rows[truth].mask(is_held_out, corrupt_labels(rows)[truth])
            n_held_out = is_held_out.sum()
        datasets.append_parquet_file(tmp_path, name, pa.Table.from_pandas(rows))
    held_out = held_out_rows(job(spark, str(tmp_path)), data_dir, table)
    assert len(held_out) == n_held_out and held_out.score.between(0, 1).all()
    assert (held_out[truth] == held_out[prediction]).mean() > floor


def test_source_mix_preserves_corpus_size(spark, data_dir):
    rows = jobs.source_mix(spark, data_dir).toPandas()
    sources = rows.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert (
        sources.target.sum() == pytest.approx(rows["size"].sum())
        and (rows.taken <= 3 * rows["size"]).all()
    )
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()


def test_token_counts_and_checksums_match_reference_tokenizers(spark, tiny_dir):
    docs = datasets.read(tiny_dir, "documents").to_pandas().set_index("doc_id").text

    def encode_docs(tokenizer_name):
        tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
        return docs.map(
            lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        ).items()

    counts = [
        (doc_id, len(docs[doc_id].encode()), len(ids), len(ids) > 1024)
        for doc_id, ids in encode_docs("byte_bpe_50k.json")
    ]
    assert_rows(jobs.token_counts(spark, tiny_dir), counts)

    packed = jobs.packed_sequences(spark, tiny_dir)
    checksums = [
        (doc_id, zlib.crc32(np.array([*ids, 1][:4096], "<u4")))
        for doc_id, ids in encode_docs("word_bpe_49k.json")
    ]
    assert_rows(packed.where("piece = 0").select("doc_id", "ids_crc32"), checksums)
    assert (
        len(set(values(packed, "sequence_id")))
        <= math.ceil(sum(values(packed, "length")) / 4096) + 1
    )


def test_cli_extracts_page_text_starting_at_headline(spark, tiny_dir, folder):
    main(["page_texts", tiny_dir, "--save-to", folder.path])
    pages = pd.read_parquet(folder.path).merge(
        datasets.read(tiny_dir, "pages").to_pandas()
    )
    assert len(pages) == 50 and (pages.n_chars == pages.text.str.len()).all()
    for page in pages.itertuples():
        assert (
            f"<h1>{page.text[:2]}" in page.html
            and "©" not in page.text
            and "track(" not in page.text
        )


def test_pipeline_applies_each_stage_and_skips_completed_stages_on_rerun(
    spark, data_dir, folder, monkeypatch
):
    packed = corpus_pipeline.run(spark, data_dir, folder.path)
    docs, labels = (
        datasets.read(data_dir, name).to_pandas() for name in ("documents", "labels")
    )
    filtered, exact_deduped, near_deduped, mixed = (
        (folder / name).read_table().toPandas()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        list(stage.columns) == list(docs.columns)
        for stage in (filtered, exact_deduped, near_deduped, mixed)
    )
    assert (
        set(docs.doc_id)
        > set(filtered.doc_id)
        > set(exact_deduped.doc_id)
        > set(near_deduped.doc_id)
        > set(mixed.doc_id)
    )

    assert (labels.doc_id.isin(filtered.doc_id) == (labels.quality == 1)).mean() > 0.98
    assert len(exact_deduped) == len({"".join(words(text)) for text in filtered.text})
    assert mixed.text.map(words).map(len).sum() == pytest.approx(
        near_deduped.text.map(words).map(len).sum(), rel=0.02
    )
    assert Counter(values(packed.where("piece = 0"), "doc_id")) == Counter(mixed.doc_id)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert_rows(corpus_pipeline.run(spark, data_dir, folder.path), packed.collect())


@pytest.mark.parametrize(
    "docs, survivors", [("odd_docs", {4, 5, 6, 7, -8, 9, None}), ("no_docs", set())]
)
def test_pipeline_handles_edge_case_rows_and_empty_tables(
    spark, tiny_dir, tmp_path, folder, request, docs, survivors
):
    docs = request.getfixturevalue(docs)
    datasets.append_parquet_file(tmp_path / "tables", "documents", docs.toArrow())
    datasets.append_parquet_file(
        tmp_path / "tables", "labels", datasets.read(tiny_dir, "labels").slice(0, 0)
    )
    packed = corpus_pipeline.run(spark, str(tmp_path / "tables"), folder.path)
    assert Counter(values((folder / "near_dedup").read_table(), "doc_id")) == Counter(
        survivors
    )
    assert (folder / "mixing").read_table().columns == docs.columns
    assert set(values(packed, "doc_id")) == set(
        values((folder / "mixing").read_table(), "doc_id")
    )


@pytest.mark.parametrize(
    "stage, dropped",
    [(corpus_pipeline.drop_copies, [1, 2, None, 7, None]), (corpus_pipeline.pack, [])],
    ids=["exact_dedup", "packing"],
)
def test_stage_handles_edge_case_rows_normally_filtered_upstream(
    spark, tiny_dir, odd_docs, stage, dropped
):
    result = stage(spark, odd_docs, tiny_dir)
    output_docs = result.where("piece = 0") if stage is corpus_pipeline.pack else result
    assert Counter(values(output_docs, "doc_id")) == Counter(
        doc_id for doc_id, *_ in EDGE_CASE_ROWS
    ) - Counter(dropped)


@pytest.mark.parametrize("n_words", [-1, 64], ids=["shuffled", "filtered"])
def test_near_dedup_matches_reference_sql_above_broadcast_threshold(
    spark, tiny_dir, monkeypatch, n_words
):
    docs = read_table(spark, tiny_dir, "documents")
    expected = run_sql(
        f"SELECT doc_id FROM ({duckdb_sql.NEAR_DUPLICATES_SQL}) WHERE kept", tiny_dir
    )["doc_id"].to_pylist()
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(tables, "FILTER_WORDS", n_words)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        deduped_df = drop_near_duplicates(
            docs.union(docs), SimilarityConfig(shingle_words=2)
        )
        assert ("Broadcast" in get_query_plan(deduped_df)) == (n_words > 0)
        assert sorted(values(deduped_df, "doc_id")) == sorted(expected)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

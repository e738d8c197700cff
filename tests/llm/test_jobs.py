"""The corpus jobs and the pipeline over small tables made up for these tests, full and empty."""

from __future__ import annotations

import hashlib
import os

import pytest

import corpus_pipeline
from limnos.llm import jobs
from tests.llm.test_corpus import prose

QUESTION = "Which of these rivers runs through the old town before it reaches the sea near the harbour"


def junk(seed: int) -> str:
    return "BUY!!! $$$ " * (5 + seed % 20) + prose(seed, 5)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    good = {i: prose(i, 60 + i % 40).capitalize() + "." for i in range(120)}
    texts = good | {200 + i: junk(i) for i in range(60)}
    texts |= {300: good[7].upper(), 301: good[8] + " more", 302: f"{good[9]} {QUESTION}", 303: good[10]}
    folder = tmp_path_factory.mktemp("corpus")
    rows = {
        "documents": ([(i, t, "en", "web") for i, t in texts.items()], "doc_id long, text string, lang string, source string"),
        "labels": ([(i, int(i < 200)) for i in range(260) if i in texts], "doc_id long, quality int"),
        "benchmark": ([(1, QUESTION), (2, None)], "item_id long, text string"),
        "pages": ([(1, "http://a.com/x"), (2, None), (3, "http://b.net/es/1")], "page_id long, url string"),
    }
    for name, (values, schema) in rows.items():
        df = spark.createDataFrame(values, schema)
        df.write.parquet(f"{folder}/full/{name}.parquet")
        (df if name in ("labels", "benchmark") else df.limit(0)).write.parquet(f"{folder}/empty/{name}.parquet")
    return folder, texts


JOBS = {
    jobs.document_quality: "doc_id held_out score predicted",
    jobs.exact_copies: "doc_id keep_id group_size kept text_sha256",
    jobs.repeated_passages: "doc_id text lines removed_lines",
    jobs.text_likelihoods: "doc_id held_out n_tokens n_known train_tokens base_score score",
    jobs.near_copies: "doc_id n_shingles component_id kept",
    jobs.benchmark_leaks: "doc_id item_id coverage",
    jobs.license_notices: "doc_id license start end coverage",
    jobs.bpe_round_trip: "doc_id n_tokens ids_sha256 decoded_sha256",
    jobs.ranked_bpe_round_trip: "doc_id n_tokens ids_sha256 decoded_sha256",
    jobs.benchmark_neighbours: "item_id rank doc_id score",
    jobs.url_verdicts: "page_id host path rule verdict",
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_return_their_columns_also_for_empty_tables(spark, tables, job):
    folder, texts = tables
    full = job(spark, f"{folder}/full")
    assert set(JOBS[job].split()) <= set(full.columns)
    rows = full.collect()
    if "component_id" in full.columns or "keep_id" in full.columns or "n_tokens" in full.columns:
        assert sorted(r.doc_id for r in rows) == sorted(texts)
    if "decoded_sha256" in full.columns:
        assert all(r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in rows)
    assert job(spark, f"{folder}/empty").collect() == []


def test_tokens_are_made_and_checked_in_one_python_worker(spark, tables):
    folder, _ = tables
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(f"{folder}/full/documents.parquet"), f"{folder}/full")
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and encoded.where("not round_trip").isEmpty()


def test_each_stage_takes_effect(spark, tables):
    folder, texts = tables
    out = corpus_pipeline.run(spark, f"{folder}/full")
    assert out.columns == ["doc_id", "lang", "source", "ids", "round_trip"]
    rows = {r.doc_id: r for r in out.collect()}
    assert all(r.round_trip for r in rows.values())
    # Junk, the lesser ids of exact copies, the longer near copy and the leaked question are gone.
    gone = {i for i in texts if 200 <= i < 260} | {7, 10, 301, 302}
    assert set(texts) - set(rows) == gone
    assert corpus_pipeline.run(spark, f"{folder}/empty").count() == 0

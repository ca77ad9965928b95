"""Tests for the pipeline stages from raw documents to packed sequences."""

from collections import Counter
from pathlib import Path

import pytest

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from ranktide.concurrency import map_concurrently
from ranktide.sources.storage import stage
from tests.llm.support import generate_prose, write_corpus
from tests.support.results import collect_records, values

BANNER = "Every single page of this invented site says this line."


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a corpus of clean documents (0-89), low-quality ones (100-103), and exact and near duplicates (200, 201)."""
    rows = [
        (n, generate_prose(n, 1500) + f"\n{BANNER}" * (n < 9), "en", "abc"[n % 3])
        for n in range(90)
    ]
    low_quality_texts = [
        "too short",
        "again " * 50,
        generate_prose(100).replace(" ", "$$$ "),
        None,
    ]
    rows += [(n, text, "en", "a") for n, text in enumerate(low_quality_texts, 100)]
    rows += [
        (200, generate_prose(50, 1500), "en", "a"),
        (201, generate_prose(51, 1500) + " more", "en", "a"),
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("planted"), documents=rows)


def test_each_stage_processes_previous_stage_output(spark, planted):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    results = []
    for _, stage_fn in STAGES:
        results.append(docs := stage(stage_fn(spark, docs, planted)))
    filtered, cleaned, deduplicated, mixed, packed = results

    assert all(result.columns == list(DOCUMENT_COLUMNS) for result in results[:-1])
    assert (
        values(filtered, "doc_id")
        == values(cleaned, "doc_id")
        == [*range(90), 200, 201]
    )
    assert [
        row["doc_id"] for row in collect_records(cleaned) if BANNER in row["text"]
    ] == [8]
    assert values(cleaned.filter("doc_id = 0"), "text", "n_chars") == [
        (generate_prose(0, 1500), len(generate_prose(0, 1500)))
    ]
    assert values(deduplicated, "doc_id") == list(range(90))
    assert Counter(values(mixed, "source")) == {"a": 60, "b": 50, "c": 25}
    assert values(packed.filter("start = 0"), "doc_id") == values(mixed, "doc_id")

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    assert values(run(spark, planted).filter("start = 0"), "doc_id") == values(
        mixed, "doc_id"
    )
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1


@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus"])
def test_every_stage_handles_edge_case_and_empty_input(spark, corpus, request):
    data_dir = request.getfixturevalue(corpus)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = map_concurrently(
        spark,
        lambda stage_fn: stage_fn(spark, docs, data_dir).toArrow(),
        dict(STAGES).values(),
    )
    assert all(result.column_names == list(DOCUMENT_COLUMNS) for result in results[:-1])
    assert all(bool(result.num_rows) == (corpus == "odd_corpus") for result in results)

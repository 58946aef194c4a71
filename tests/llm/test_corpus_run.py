"""The whole corpus pipeline on small made-up tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string"
WORDS = [f"{a}{b}{c}" for a in "bdfkl" for b in "aeiou" for c in ("n", "ster", "t", "rum", "lis")]


def prose(seed: int, n: int = 150) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def write(spark, folder, texts, labels):
    rows = [(i, t, "en", "s", len(t or ""), "x") for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_run_packs_one_document_of_each_group(spark, tmp_path):
    good = {i: prose(i) for i in range(60)}
    copies = {100: good[3], 101: good[3] + " end", 102: "too short", 103: None, 104: "bad " * 200}
    tables = write(spark, tmp_path, [*good.items(), *copies.items(), (None, prose(500)), (5, good[5])], [])
    pieces = corpus_pipeline.run(spark, tables).collect()
    # Without labels the classifier lets all pass; copies, short and repetitive texts are gone.
    assert {r["doc_id"] for r in pieces} == {*good, None}
    sizes: dict = {}
    for r in pieces:
        assert r["length"] > 0 and r["offset"] + r["length"] <= 2048
        sizes.setdefault(r["doc_id"], []).append((r["start"], r["length"], r["doc_tokens"]))
    for parts in sizes.values():
        at = 0
        for start, length, whole in sorted(parts):
            assert start == at
            at += length
        assert at == whole


def test_run_on_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], [])).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, None, 0)], [(999, 1, 0)]])
def test_without_usable_labels_all_documents_stay(spark, tmp_path, labels):
    tables = write(spark, tmp_path, [(i, prose(i)) for i in range(5)], labels)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = corpus_pipeline.drop_poor_quality(spark, docs, tables)
    assert kept.columns == corpus_pipeline.COLUMNS and kept.count() == 5

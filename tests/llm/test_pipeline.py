"""The stages of the corpus pipeline over a data folder, and over an empty table."""

import os

import pytest

import corpus_pipeline

pytestmark = pytest.mark.filterwarnings("ignore")


def test_each_stage_takes_what_the_last_one_kept(spark, small, tmp_path):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    columns, counts = docs.columns, [docs.count()]
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, small).write.parquet(str(tmp_path / str(k)))
        docs = spark.read.parquet(str(tmp_path / str(k)))
        counts.append(docs.count())
        assert docs.columns == columns or k == len(corpus_pipeline.STAGES) - 1
    start, good, single, scanned, mixed, encoded = counts
    assert start > good > single == scanned < mixed == encoded
    assert docs.where("n_tokens > 0").count() == encoded


def test_empty_and_missing_values(spark, small):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for rows in ([], [(1, None, None, None, None), (2, "", "en", None, 0)]):
        docs = spark.createDataFrame(rows, schema)
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, small).count() <= len(rows)


def test_missing_and_shared_ids_lose_no_document(spark, small):
    # Made-up texts, one with a made-up password.
    texts = [" ".join(f"{w}{'abcdefghij'[k % 10]}{'klmnopq'[k % 7]}" for k in range(60)) for w in ("sun", "moon", "sea", "wind", "rain")]
    texts[1] += ' password = "abc123-xyz"'
    ids = [None, None, 7, 7, 8]
    rows = [(i, t, "en", "web", len(t)) for i, t in zip(ids, texts)] + [(9, texts[2], "en", "web", len(texts[2]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    want = sorted((str(i), t.replace("abc123-xyz", "[REDACTED]")) for i, t in zip(ids, texts))
    single = corpus_pipeline.drop_near_duplicates(spark, docs, small)
    clean = corpus_pipeline.redact_secrets(spark, single, small)
    assert sorted((str(r.doc_id), r.text) for r in clean.collect()) == want
    mixed = [(str(r.doc_id), r.text) for r in corpus_pipeline.mix_sources(spark, clean, small).collect()]
    assert sorted(set(mixed)) == want and max(map(mixed.count, mixed)) <= 2


def test_columns_of_any_name_pass_every_stage(spark, small):
    # A made-up text with a made-up password.
    text = " ".join(f"sun{'abcdefghij'[k % 10]}{'klmnopq'[k % 7]}" for k in range(60)) + ' password = "abc123-xyz"'
    names = ["_row", "_finish", "_blob", "_secret", "_found", "_pieces", "key", "row", "blob", "size", "target", "copy", "fp", "page"]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names)
    docs = spark.createDataFrame([(1, text, "en", "web", len(text), *names)], schema)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small)
        assert {tuple(r[n] for n in names) for r in docs.collect()} == {tuple(names)}

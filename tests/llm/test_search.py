"""Top-k search and near duplicates against brute force on small invented rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlog.llm import queries, simhash, top_k
from flightlog.llm.components import connected_components


@pytest.mark.parametrize("scale", [3, 40, 2_000_000, 2**30])
def test_top_k_equals_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 60)
    monkeypatch.setattr(top_k, "QUERY_ROWS", 9)
    rng = np.random.default_rng(scale)
    vectors = rng.integers(-scale, scale, (200, 5))
    vectors[50:110] = vectors[50]  # many equal vectors
    vectors[7] = 0
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + [(500, None), (501, []), (502, [1, 2])],
                                 "vec_id long, vector array<long>")
    got = top_k.top_k(rows, rows.where("vec_id % 10 = 0 or vec_id in (7, 502)"), 6).collect()
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got}
    asked = [k for k in range(200) if k % 10 == 0 or k == 7]
    assert len(found) == len(got) == 6 * len(asked)
    for q in asked:
        score = vectors @ vectors[q]
        order = [k for k in np.lexsort((np.arange(200), -score)) if k != q][:6]
        assert [found[q, r + 1] for r in range(6)] == [(k, score[k]) for k in order]


def test_large_components_take_part(spark, tmp_path):
    rows = [(0, [1.0, 1.0]), (20, [2.0**41, 0.0]), (3, [1.0, float("inf")]), (4, [1.0, None]), (5, None), (6, [0.5, 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = queries.nearest_vectors(spark, str(tmp_path), 2)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 20, 2**53), (0, 2, 6, 2048), (20, 1, 0, 2**53), (20, 2, 6, 2**52)]
    spark.createDataFrame([(7, [2.0**41, 0.0])], "vec_id long, embedding array<double>").write.mode("append").parquet(str(tmp_path / "embeddings.parquet"))
    with pytest.raises(Exception, match="too large|Overflow"):  # a score of 2**94
        queries.nearest_vectors(spark, str(tmp_path), 2).collect()


def groups_by_hand(n, linked):
    owner = list(range(n))

    def top(k):
        while owner[k] != k:
            k = owner[k]
        return k

    for a, b in linked:
        a, b = top(a), top(b)
        owner[max(a, b)] = min(a, b)
    return [top(k) for k in range(n)]


def test_components_of_paths_and_stars(spark):
    edges = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 160)] + [(200, 200), (170, 169), (169, 170)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    want = groups_by_hand(201, edges)
    assert got == {k: c for k, c in enumerate(want) if c != k}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("crowd", [3, 1000])
def test_links_connect_all_close_fingerprints(spark, crowd):
    rng = np.random.default_rng(8)
    centres = rng.integers(0, 2**63, 12, dtype=np.uint64)
    flips = (np.uint64(1) << rng.integers(0, 64, (12, 25, 3), dtype=np.uint64))
    prints = np.unique(centres[:, None] ^ np.bitwise_xor.reduce(flips, axis=2))
    rows = [(int(np.int64(p.view(np.int64))), k) for k, p in enumerate(prints)]
    edges = simhash.links(spark.createDataFrame(rows, "fp long, node long"), crowd=crowd).collect()
    close = [(i, j) for i in range(len(prints)) for j in range(i) if np.bitwise_count(prints[i] ^ prints[j]) <= 2]
    assert groups_by_hand(len(prints), [tuple(e) for e in edges]) == groups_by_hand(len(prints), close)


def test_near_duplicates_of_odd_rows(spark):
    base = " ".join(f"word{k}" for k in range(400))
    rows = [(5, base), (3, base.upper()), (9, base.replace("word7 ", "other ")), (4, None), (8, ""), (6, " \n"), (1, "two words"), (2, "Two\twords")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {k: r.component_id for k, r in got.items() if k != 9} == {5: 3, 3: 3, 4: 4, 8: 4, 6: 4, 1: 1, 2: 1}
    assert got[4].fingerprint == "0" * 16
    kept = simhash.keep_first(docs.unionAll(docs).withColumn("_note", F.lit(1)))
    assert kept.columns == ["doc_id", "text", "_note"]
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id != 9) == [1, 3, 4]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0

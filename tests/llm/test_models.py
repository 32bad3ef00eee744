"""Vector codes, importance resampling and the language model against brute force, on rows made up for the tests."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from flightlog.llm import importance, language_model, queries, vector_codes


def codes_by_hand(vectors, parts, entries, rounds):
    """Indexes, errors and codebooks, with every distance computed in every round."""
    width = vectors.shape[1] // parts
    codes, error, books = [], np.zeros(len(vectors), object), []
    for p in range(parts):
        x = vectors[:, p * width:(p + 1) * width]
        book = x[:entries].copy()
        for k in range(rounds + 1):
            distance = ((x[:, None] - book[None]) ** 2).sum(-1)
            near = distance.argmin(1)
            if k < rounds:
                for e in set(near.tolist()):
                    book[e] = x[near == e].sum(0) // (near == e).sum()
        codes.append(near)
        error += distance.min(1)
        books.append(book)
    return np.stack(codes, 1), error, books


@pytest.mark.parametrize("size", [0.3, 2e5])  # the larger needs more than doubles hold exactly
def test_vector_codes_equal_brute_force(spark, size):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 8)) * size
    vectors[40:90] = vectors[2]
    whole = np.array([[math.floor(1024 * v) for v in row] for row in vectors], object)
    rows = [(k, row.tolist(), "note") for k, row in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [1.0] * 7 + [float("nan")], "x"), (902, [1.0] * 7 + [None], "x"), (903, [], "x"), (904, [1.0] * 4, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, code string").repartition(3)
    found, books = vector_codes.compress(table, entries=30)
    want, error, entries = codes_by_hand(whole, 4, 30, 4)
    assert sorted((r.vec_id, r.code, r.error) for r in found.collect()) == [(k, c, e) for k, (c, e) in enumerate(zip(want.tolist(), error))]
    assert all((books.entries(p) == entries[p]).all() for p in range(4))
    back = {r.vec_id: r.vector for r in vector_codes.expand(found, books).collect()}
    assert all(sum((a - b * 1024) ** 2 for a, b in zip(whole[k], back[k])) == pytest.approx(error[k], rel=1e-6, abs=1e-3) for k in range(300))


def test_vector_code_report(spark, tmp_path):
    rows = [(k, [k / 8, 0.0, -k / 16, 1.0], None if k % 3 else k % 2) for k in range(400)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {r.vec_id: r for r in queries.vector_code_errors(spark, str(tmp_path)).collect()}
    whole = np.array([[math.floor(1024 * v) for v in x] for _, x, _ in rows], object)
    codes, error, books = codes_by_hand(whole, 4, 256, 4)
    by_label = Counter()
    for (_, _, label), e in zip(rows, error):
        by_label[label] += e
    digest = hashlib.sha256(",".join(str(v) for b in books for v in b.ravel()).encode()).hexdigest()
    for k, (_, _, label) in enumerate(rows):
        assert tuple(got[k]) == (k, bytes(codes[k].tolist()).hex(), error[k], by_label[label], digest)
    empty, books = vector_codes.compress(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert empty.count() == 0 and books is None


def test_checksums_of_all_lengths():
    features = [b"", b"a", b"\xff" * 5, "né".encode(), *(bytes([k % 256]) * (k % 40) for k in range(700))]
    assert importance.checksums(features).tolist() == [zlib.crc32(f) for f in features]
    assert importance.checksums([]).tolist() == []


def made_up_texts(n, seed=5):
    rng = np.random.default_rng(seed)
    words = ["sun", "Moon", "sea-wind", "né", "x1", "THE", "of", "_", "tide"]
    texts = [" ".join(rng.choice(words, rng.integers(0, 60))) for _ in range(n)]
    return texts + [None, "", " \n", "only", texts[3]]


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_brute_force(spark, longest):
    texts = made_up_texts(200)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, score string")
    target = spark.createDataFrame([("the sun of né",), (None,)], "text string")

    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 50 for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)

    s = Counter(b for t in texts for b in buckets(t)[0])
    t = Counter(buckets("the sun of né")[0])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    want, able = {}, []
    for k, text in enumerate(texts):
        found, n = buckets(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        want[k] = [k, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))]
        able += [k] * (n >= 20)
    order = sorted(able, key=lambda k: (-want[k][3], k))[:len(able) * 10 // 100]
    got = importance.resample(docs, target, longest=longest, buckets=50).collect()
    assert sorted(map(list, got), key=lambda r: r[0]) == [want[k] + [order.index(k) + 1 if k in order else None] for k in range(len(texts))]


def test_resampling_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a " * 30), (1, "b " * 30), (1, "b " * 30)] * 5, "doc_id long, text string")
    nothing = spark.createDataFrame([], "text string")
    got = importance.resample(docs, nothing).collect()
    assert len(got) == 15 and [r["rank"] for r in got if r["rank"]] == [1]
    assert importance.resample(docs.limit(0), nothing).count() == 0


def test_counts_come_back_from_the_filter():
    rng = np.random.default_rng(9)
    grams = rng.integers(1, 2**63, 4000, dtype=np.uint64)
    counts = rng.integers(1, 3000, 4000)
    level = np.searchsorted(language_model.thresholds(), counts, "right")
    where = language_model._slice_of(grams, 2)
    blocks = [language_model.filter_slice(grams[where == k], level[where == k]) for k in range(2)]
    halves = [language_model.levels(grams, blocks[k], k, 2) for k in range(2)]
    found = halves[0] + halves[1]
    assert (found >= level).all() and (found == level).mean() > 0.99
    assert (language_model.levels(rng.integers(1, 2**63, 4000, dtype=np.uint64), np.concatenate(blocks), 0, 2) == 0).mean() > 0.98
    assert (np.abs(language_model.estimates()[level] / counts - 1) < 0.5).all()


def test_exact_baseline_and_model(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 4)  # most words meet their counts in the join
    texts = made_up_texts(150) + ["unseen words", "Unseen " * 3]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, score string")
    model = language_model.learn(docs.where("doc_id < 120"))

    def tokens(text):
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]

    count = Counter(w for t in texts[:120] for w in tokens(t))
    assert (model.tokens, model.distinct) == (count.total(), len(count))
    got = {r.doc_id: r for r in language_model.score(docs, model).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        base = sum(math.log10((count[w] + 1) / (count.total() + len(count) + 1)) for w in tokens(text))
        assert (got[k].n_tokens, got[k].n_known) == (len(tokens(text)), sum(w in count for w in tokens(text)))
        assert got[k].base_score == pytest.approx(base) and got[k].score < 0
    monkeypatch.setattr(language_model, "PIECE_BYTES", language_model.SLICE_BITS // 8)
    monkeypatch.setattr(language_model, "ITEM_BITS", 20_000)  # several slices, one broadcast at a time
    wide = language_model.learn(docs.where("doc_id < 120"))
    assert wide.slices > 2
    again = {r.doc_id: r.score for r in language_model.score(docs, wide).collect()}
    assert all(again[k] == pytest.approx(r.score, abs=0.5) for k, r in got.items())


def test_model_prefers_the_order_it_learned(spark):
    line = "the old boat left the small harbour before the storm came over the hills"
    learned = spark.createDataFrame([(k, line) for k in range(40)], "doc_id long, text string")
    shuffled = " ".join(sorted(line.split()))
    asked = spark.createDataFrame([(1, line), (2, shuffled), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score(asked, language_model.learn(learned)).collect()}
    assert got[1].score > got[2].score + 3 and got[1].base_score == pytest.approx(got[2].base_score)
    nothing = language_model.learn(learned.limit(0))
    assert {r.base_score for r in language_model.score(asked, nothing).collect()} == {0.0}
    assert language_model.score(asked.limit(0), nothing).count() == 0

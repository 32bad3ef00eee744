"""Quality rules, the learned score, languages, mixing, shards and secrets on rows made up for the tests."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlog.llm import language, mixing, quality_classifier, quality_rules, queries, secret_scan, sharding
from flightlog.session import scratch_path

DOCS = "doc_id long, text string, source string"


def repeated_by_hand(words):
    """Positions covered by an 8-word window that occurs at least twice."""
    seen = {}
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i:i + 8]), []).append(i)
    return len({i + k for places in seen.values() if len(places) > 1 for i in places for k in range(8)})


def test_measurements_and_policies(spark):
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(["a", "b", "é"], n)) for n in (0, 7, 8, 9, 40, 200)]
    texts += ["one two\n one two\n\none two\nx", "  \x85", "A# B$\tC|", None]
    ledger = quality_rules.build_ledger(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    for r in ledger.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        lines = [x for x in (texts[r.doc_id] or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert r.n_words == len(words) and r.word_chars == sum(map(len, words))
        assert r.n_repeat_words == repeated_by_hand(words)
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert bool(r.failures & 1) == (len(words) < 20)
    parts = quality_rules.ablate(ledger, "v1").collect()
    bits = [r.failures for r in ledger.collect()]
    for p in parts:
        bit = quality_rules.rule_mask([p.rule])
        assert (p.n_failed, p.n_only) == (sum(b & bit > 0 for b in bits), sum(b == bit for b in bits))


def test_passing_rows_keep_their_columns(spark):
    good = " ".join(f"word{k}" for k in range(30))
    rows = spark.createDataFrame([(1, good, None), (2, "short", "x"), (1, good, None), (3, None, "y")], "key long, text string, row string")
    assert quality_rules.keep_passing(rows, "v1").collect() == [(1, good, None)] * 2
    assert quality_rules.keep_passing(rows.limit(0), "v1").count() == 0


def test_pairwise_score_separates_held_out_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(k, " ".join(w + "###" * (k % 3 == 0) for w in rng.choice(["sun", "moon", "sea", "wind"], 50)), int(k % 3 > 0)) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    ranking = quality_classifier.learn(docs.select("doc_id", "text"), docs.where("doc_id < 200"))
    scored = quality_classifier.score_documents(docs, ranking).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in scored if r.doc_id >= 200]) > 0.95
    one_sided = quality_classifier.learn(docs, docs.where("quality = 1"))
    assert quality_classifier.score_documents(docs, one_sided).select("score").distinct().count() == 1


def test_quality_ranking_learns_from_every_labelled_row(spark):
    # Made-up texts: only one document in 30,000 is bad.
    docs = spark.range(30_000).selectExpr("id AS doc_id", "IF(id = 17, repeat('### ', 30), repeat('sun moon ', 15)) AS text", "IF(id = 17, 0, 1) AS quality")
    scored = quality_classifier.score_documents(docs, quality_classifier.learn(docs, docs))
    assert [r.doc_id for r in scored.where("predicted = 0").collect()] == [17]


def test_languages(spark):
    stems = {"xx": ["blor", "quin", "zaff"], "yy": ["ämt", "öhr", "schlü"]}  # invented languages
    rng = np.random.default_rng(4)
    rows = [(k, " ".join("".join(rng.choice(stems[lang], 3)) for _ in range(60)), lang) for k, lang in enumerate(["xx", "yy"] * 60)]
    docs = spark.createDataFrame(rows + [(900, None, "xx"), (901, "12 ²!", None), (902, "", "yy")], "doc_id long, text string, lang string")
    dictionaries = language.learn_dictionaries(docs.where("doc_id < 80"))
    got = {r.doc_id: r for r in language.identify(docs, dictionaries).collect()}
    assert all(got[k].lang_pred == lang for k, _, lang in rows)
    assert {got[k].lang_pred for k in (900, 901, 902)} == {"und"}
    assert {r.lang_pred for r in language.identify(docs, {}).collect()} == {"und"}


def fill_by_hand(sizes, weights, budget):
    """Share a budget by weight, cap at twice the size, and share the excess again until none is above."""
    target, full = dict.fromkeys(sizes, 0.0), set()
    while True:
        left = budget - sum(2 * sizes[s] for s in full)
        open_ = [s for s in sizes if s not in full]
        target = {s: 2 * sizes[s] if s in full else left * weights[s] / sum(weights[o] for o in open_) for s in sizes}
        above = {s for s in open_ if target[s] > 2 * sizes[s]}
        if not above:
            return target
        full |= above


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(6)
    sources = ["a", "b", "é", None]
    rows = [(k, " ".join(["w"] * int(rng.integers(0, 60))), sources[min(int(rng.integers(0, 9)), 3)]) for k in range(900)]
    docs = spark.createDataFrame(rows, DOCS)
    queued = mixing.queue(docs).withColumn("taken", mixing.copies() * F.col("size")).collect()
    sizes = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in sources}
    want = fill_by_hand(sizes, dict(zip(sources, (3, 1, 2, 3))), 1.5 * sum(sizes.values()))
    assert len(queued) == len(rows)
    for s in sources:
        own = [r for r in queued if r.source == s]
        assert own[0].target == pytest.approx(want[s]) and own[0].source_size == sizes[s]
        assert abs(sum(r.taken for r in own) - want[s]) <= 30  # half the longest document
        assert all(r.taken <= 2 * r.size for r in own)
    delivered = Counter()
    for r in mixing.mix(docs).collect():
        delivered[r.doc_id] += len(r.text.split())
    assert {r.doc_id: r.taken for r in queued if r.taken} == +delivered
    assert mixing.queue(docs.limit(0)).count() == 0
    assert mixing.queue(docs.withColumn("text", F.lit(None).cast("string"))).agg(F.sum(mixing.copies())).first()[0] == 0


def test_shards_are_even_and_stable(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id % 700 as doc_id", "cast(null as string) as note", "id as shard")
    placed = sharding.assign_shards(rows.drop("shard"), 7)
    got = placed.collect()
    assert sorted(r.doc_id for r in got) == sorted(k % 700 for k in range(1000))
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(7)}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert {len(x) for x in slots.values()} == {142, 143}
    assert sorted(got, key=str) == sorted(sharding.assign_shards(rows.repartition(5), 7).collect(), key=str)
    assert sharding.assign_shards(rows.limit(0), 7).count() == 0
    docs = spark.range(50).selectExpr("id as doc_id", "'text' as text")
    sharding.write_shards(docs, sharding.assign_shards(docs.select("doc_id"), 3), str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().count() == 3


def test_whole_documents_are_written_as_shards(spark, tmp_path):
    texts = [(None, "no key"), (None, "no key either"), (1, "twice"), (1, "twice"), (2, "one text"), (2, "another text"), (3, None)]
    rows = texts + [(k, f"text {k}") for k in range(10, 60)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.document_shards(spark, str(tmp_path), 4, str(tmp_path / "shards")).collect()
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted(((r.doc_id, r.text) for r in written), key=str) == sorted(rows, key=str)
    assert sorted((r.shard, r.slot) for r in got) == sorted((k % 4, k // 4) for k in range(len(rows)))
    held = {(r.shard, r.slot): (r.doc_id, len(r.text or "") + 8, zlib.crc32((r.text or "").encode())) for r in written}
    assert held == {(r.shard, r.slot): (r.doc_id, r.size, r.text_crc32) for r in got}


def test_shards_have_files_of_consecutive_slots(spark, tmp_path):
    docs = spark.range(100).selectExpr("id as doc_id", "'text' as text")
    written = sharding.write_shards(docs, sharding.assign_shards(docs.select("doc_id"), 2), str(tmp_path / "shards"), file_rows=20)
    files = written.groupBy("shard", F.input_file_name()).agg(F.min("slot").alias("a"), F.max("slot").alias("b"), F.count("*").alias("n")).collect()
    assert len(files) == 6 and all(r.b - r.a + 1 == r.n <= 20 for r in files)


# All keys and passwords below are made up for the test.
SECRETS = [
    "nothing here", None, "", 'é password = "abc123-xyz" and token: 12345', "AKIA" + "Q7" * 8 + " AKIASHORT",
    "0123456789abcdef01234567 password=token: abcdefgh", "😀 api_key='" + "0a" * 15 + "' secret:x",
    'é password = "abc123-xyz" and token: 12345',
]


def spans_by_hand(text):
    kinds = [("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]
    found = [(m.start(), k, m.end(), name) for k, (name, p, g, n) in enumerate(kinds) for m in re.finditer(p, text or "") if len(m[g]) >= n]
    return [(name, a, b) for a, _, b, name in sorted(found)]


def test_secrets_are_found_once_per_content(spark):
    docs = spark.createDataFrame([*enumerate(SECRETS)], "doc_id long, text string")
    ledger = scratch_path(spark, "ledger")
    for part in (docs.where("doc_id < 5"), docs, docs.limit(0)):  # the second scan meets known contents
        got = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.scan(part, ledger).collect()}
        assert got == {r.doc_id: spans_by_hand(r.text) for r in part.collect()}
    kept = secret_scan.read_ledger(spark, ledger)
    assert kept.count() == kept.select("blob", "kind", "version").distinct().count() == 3 * len({t or "" for t in SECRETS})
    clean = secret_scan.redact(docs, F.lit(True)).collect()
    assert clean[0].text == "nothing here" and clean[1].text is None
    assert clean[3].text == 'é password = "[REDACTED]" and token: 12345'
    assert not any(spans_by_hand(r.text) for r in clean)


def test_later_scans_take_only_what_is_new(spark):
    # Made-up texts with made-up passwords.
    rng = np.random.default_rng(8)
    rows = [(k, f"password={rng.bytes(6).hex()} " + rng.bytes(9_000).hex(" ")) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ledger = scratch_path(spark, "ledger")
    first = secret_scan.scan(docs, ledger).collect()
    again = secret_scan.scan(docs, ledger).collect()
    assert sorted(first) == sorted(again) and secret_scan.read_ledger(spark, ledger).count() == 3 * len(rows)
    wanted = docs.where("doc_id < 3").select(secret_scan.content_address(F.col("text")).alias("blob"))
    texts = docs.select(secret_scan.content_address(F.col("text")).alias("blob"), "text")
    assert {r.blob for r in wanted.collect()} == {r.blob for r in secret_scan.only_unseen(texts, wanted).collect()}
    assert secret_scan.only_unseen(texts, wanted.limit(0)).count() == 0


def test_a_raised_rule_version_scans_again_for_that_rule(spark):
    docs = spark.createDataFrame([*enumerate(SECRETS)], "doc_id long, text string")
    ledger = scratch_path(spark, "ledger")
    secret_scan.scan(docs, ledger).count()
    rules = [r if r.kind != "access" else secret_scan.SecretRule("access", 2, r"AKIA[A-Z]+", 0, 9) for r in secret_scan.RULES]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.scan(docs, ledger, rules=rules).collect()}
    start = SECRETS[4].index("AKIASHORT")
    assert got.pop(4) == [("access", start, start + 9)]
    assert got == {k: spans_by_hand(t) for k, t in enumerate(SECRETS) if k != 4}
    versions = secret_scan.read_ledger(spark, ledger).groupBy("kind", "version").count().collect()
    assert {tuple(r) for r in versions} == {(k, v, len({t or "" for t in SECRETS})) for k, v in (("assign", 1), ("access", 1), ("access", 2), ("hex", 1))}


def test_secrets_of_missing_and_shared_keys(spark):
    rows = [(None, SECRETS[3]), (1, SECRETS[4]), (1, SECRETS[4]), (2, SECRETS[5]), (2, SECRETS[6]), (None, "clean")]
    found = secret_scan.scan(spark.createDataFrame(rows, "doc_id long, text string"), scratch_path(spark, "ledger"))
    got = [(r.doc_id, r.blob, [tuple(s) for s in r.spans]) for r in found.collect()]
    assert sorted(got, key=str) == sorted(((k, hashlib.sha256(t.encode()).hexdigest(), spans_by_hand(t)) for k, t in rows), key=str)

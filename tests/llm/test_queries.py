"""Whole results of the corpus queries against plain Python, on a folder made up for the test."""

import hashlib
import os
import re
import struct

import numpy as np
import pytest
import xxhash

from flightlog.llm import queries

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = np.random.default_rng(12)
    names = ["sun", "Moon", "sea", "wind", "été", "##", "a|b", "rain", "\x85"]
    texts = [" ".join(rng.choice(names, int(n))) for n in rng.integers(0, 90, 40)]
    long = " ".join(f"w{k}" for k in range(400))
    texts += [None, "", " \n\t", "one", "one two", long, long.upper(), long + " end", long.replace("w7 ", "w8 "), "same line\n" * 30]
    texts += ['password = "abc123-xyz" token: 12345', "AKIA" + "Q7" * 8 + " " + "0a" * 15, "[UNK] <s> ünïcödé 日本語 😀", texts[3]]  # made-up keys
    path = tmp_path_factory.mktemp("corpus")
    rows = [(3 * k + 1, t, "en", "web") for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(str(path / "documents.parquet"))
    return str(path), {k: t or "" for k, t, _, _ in rows}


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_rule_verdicts(spark, folder):
    path, texts = folder
    got = {r.doc_id: r for r in queries.quality_rule_verdicts(spark, path).collect()}
    assert set(got) == set(texts)
    for k, text in texts.items():
        words, seen = WORDS.findall(text), {}
        for i in range(len(words) - 7):
            seen.setdefault(tuple(words[i:i + 8]), []).append(i)
        repeated = len({i + j for at in seen.values() if len(at) > 1 for i in at for j in range(8)})
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated)
        assert r.base_failed == (len(words) < 20 or 100 * repeated > 30 * len(words))
        assert not (r.kept and r.base_failed)


def test_near_duplicate_groups(spark, folder):
    path, texts = folder
    prints = {}
    for k, text in texts.items():
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[k] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {k: k for k in texts}
    for _ in texts:  # the smallest id spreads along the links
        group = {k: min(group[j] for j in texts if (prints[j] ^ prints[k]).bit_count() <= 2) for k in texts}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicate_groups(spark, path).collect()}
    assert got == {k: (f"{prints[k]:016x}", group[k]) for k in texts}


def test_secret_digests(spark, folder):
    path, texts = folder
    rules = [("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]
    want = {}
    for k, text in texts.items():
        spans = sorted((m.start(), n, name, m.end()) for n, (name, p, g, least) in enumerate(rules) for m in re.finditer(p, text) if len(m[g]) >= least)
        joined = ",".join(f"{name}:{a}:{b}" for a, _, name, b in spans)
        want[k] = (*[sum(s[2] == name for s in spans) for name, *_ in rules], sha(joined), joined)
    got = {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256, r.spans) for r in queries.document_secrets(spark, path).collect()}
    assert got == want and any(w[0] for w in want.values()) and any(w[1] for w in want.values())


def test_token_counts_and_encodings(spark, folder):
    import sentencepiece
    import tokenizers

    path, texts = folder
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in queries.token_lengths(spark, path).collect()}
    assert got == {k: (len(t.encode()), len(pieces.encode(t)), len(pieces.encode(t)) > 4096) for k, t in texts.items()}

    words = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words.no_truncation()
    words.no_padding()
    want = {}
    for k, t in texts.items():
        ids = words.encode(t, add_special_tokens=False).ids
        want[k] = (len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)), sha(words.decode(ids, skip_special_tokens=False)))
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in queries.encoded_documents(spark, path).collect()}
    assert got == want


def test_mix_takes_what_the_targets_ask_for(spark, folder):
    path, texts = folder
    got = queries.source_mix(spark, path).collect()
    total = sum(len(WORDS.findall(t)) for t in texts.values())
    assert {r.doc_id: r.size for r in got} == {k: len(WORDS.findall(t)) for k, t in texts.items()}
    assert {(r.source_size, r.target) for r in got} == {(total, 1.5 * total)}
    assert all(r.taken in (0, r.size, 2 * r.size) for r in got)
    assert abs(sum(r.taken for r in got) - 1.5 * total) <= max(r.size for r in got) / 2

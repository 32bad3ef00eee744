"""Both tokenizers against their libraries, on invented texts with odd characters, and merging against single steps."""

import os
import random

import numpy as np
import pytest

from flightlog.llm.merging import NO_RANK, PairTable, merge_sequences
from flightlog.llm.token_counts import count_tokens
from flightlog.llm.word_bpe import codec_for, encode_texts

PARTS = [" ", "  ", "\n", "\t", "a", "The", "é", "½", "①", "😀", "́", "<|endoftext|>", "<|", "'s", "'LL", "日本語", "한", "\r",
         "\x00", "ing", "aaaa", "==", "0", "123", ".", "　", "\xa0", "Σ", "ΟΣ", "İ", "_", "²", "</w>", "<s>", "<0x0A>", "▁", "reading"]


def invented_texts(n: int) -> list[str]:
    rng = random.Random(5)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 30))) for _ in range(n)]
    return [*texts, "", " " * 900, "ab" * 2500, "".join(rng.choice("abcdet") for _ in range(4000))]


def merge_by_steps(symbols, pairs):
    """One merge at a time: the lowest rank, leftmost first."""
    symbols = list(symbols)
    while len(symbols) > 1:
        rank, merged = pairs.find(np.array(symbols[:-1], np.int64), np.array(symbols[1:], np.int64))
        k = int(np.argmin(rank))
        if rank[k] >= NO_RANK:
            break
        symbols[k:k + 2] = [int(merged[k])]
    return symbols


def test_batched_merging_equals_single_steps():
    rng = np.random.default_rng(3)
    keys = [(a, b) for a in range(12) for b in range(12) if rng.random() < 0.5]
    pairs = PairTable(*zip(*keys), rng.permutation(len(keys)), rng.integers(0, 12, len(keys)))
    sequences = [rng.integers(0, 12, n) for n in (1, 2, 3, 1, 40, 7, 260, 5)]
    flat, lengths = merge_sequences(np.concatenate(sequences), np.array([len(s) for s in sequences]), pairs)
    got = [x.tolist() for x in np.split(flat, np.cumsum(lengths)[:-1])]
    assert got == [merge_by_steps(s, pairs) for s in sequences]
    assert len(merge_sequences(np.array([], np.int64), np.array([], np.int64), pairs)[1]) == 0


def test_token_counts_equal_the_library(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = invented_texts(1500)
    want = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts, num_threads=1)
    rows = spark.createDataFrame([*enumerate(texts), (-1, None), (0, texts[0])], "doc_id long, text string")
    got = count_tokens(rows, path, 100).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        n = 0 if r.doc_id < 0 else len(want[r.doc_id])
        size = 0 if r.doc_id < 0 else len(texts[r.doc_id].encode())
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, size, n > 100)


def test_word_encoding_equals_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    texts = invented_texts(1500)
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(-1, None, None)], "doc_id long, text string, n_tokens string")
    codec = codec_for(path)
    for r in encode_texts(rows, path, ids=True).collect():
        want = library.encode(texts[r.doc_id] if r.doc_id >= 0 else "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == want
        assert codec.decode(bytes(r.token_ids)) == library.decode(want, skip_special_tokens=False)
        assert r.n_tokens == len(want)


def test_empty_tables_stay_empty(spark):
    folder = os.environ["TOKENIZER_DIR"]
    none = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(none, os.path.join(folder, "piece_bpe_32k.model"), 5).collect() == []
    assert encode_texts(none, os.path.join(folder, "word_bpe_49k.json")).collect() == []

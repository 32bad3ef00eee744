"""BPE encoding and decoding of whole texts, by proposing tokens and checking them.

For every new word, greedy longest match proposes a split into vocabulary
tokens.  The proposal is the true encoding exactly when no merge would have
crossed any boundary between neighbouring tokens, and that is tested for all
neighbours of a batch together in arrays.  Only the words that fail go through
exact merging.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlog.llm.arrow import slices
from flightlog.llm.merging import NO_RANK, PairTable, merge_sequences

CACHED_WORDS = 300_000  # words whose encoding a Python worker remembers; the memory stays bounded


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes, in order,
    take the characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


class WordCodec:
    """Encodes and decodes texts with a byte-level BPE vocabulary whose words end in a suffix.

    ``path`` is a tokenizer file that composes (NFC), collapses white space and
    lower-cases a text, then cuts it by one pattern.  Special tokens named in
    the file are recognised inside texts.  Letters and digits are told apart by
    the Unicode version of the ``regex`` package; characters newer than the
    tokenizer library's own tables may be cut differently there.
    """

    def __init__(self, path: str):
        import regex

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        steps = [s["type"] for s in spec["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or spec.get("decoder") or not model.get("end_of_word_suffix"):
            raise ValueError("unsupported kind of tokenizer file")
        self.end = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        names = {i: t for t, i in self.vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names.update({i: t for t, i in self.special.items()})
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.cut = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.bytes = str.maketrans(dict(enumerate(byte_symbols())))
        self._read_merges(model["merges"])
        self.ids: dict[str, bytes] = {}  # by word: token ids, and the tokens spelled out
        self.spelled: dict[str, str] = {}

    def _read_merges(self, merges: list) -> None:
        """Pair table, merge tree and the tokens that greedy match may propose."""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        left = np.array([self.vocab[a] for a, _ in pairs], np.int64)
        right = np.array([self.vocab[b] for _, b in pairs], np.int64)
        merged = np.array([self.vocab[a + b] for a, b in pairs], np.int64)
        rank = np.arange(len(pairs), dtype=np.int64)
        self.pairs = PairTable(left, right, rank, merged)
        # How each token came about: its two parts and the rank of that merge; -1 for a single symbol.
        self.made = np.full(len(self.names), -1, np.int64)
        self.left, self.right = self.made.copy(), self.made.copy()
        self.made[merged], self.left[merged], self.right[merged] = rank, left, right
        # Greedy match proposes only tokens that merging itself would reach.
        tokens = sorted(self.vocab, key=self.vocab.get)
        flat, lengths = self._symbols(tokens)
        ids, sizes = merge_sequences(flat, lengths, self.pairs)
        whole = {t for t, n in zip(tokens, sizes.tolist()) if n == 1}
        self.inner = {t: self.vocab[t] for t in whole if not t.endswith(self.end)}
        self.last = {t[:-len(self.end)]: self.vocab[t] for t in whole if t.endswith(self.end) and t != self.end}
        self.longest = max(map(len, self.last))
        # Longest inner token by its first three symbols: no longer match is tried there.
        self.reach: dict[str, int] = {}
        for t in self.inner:
            self.reach[t[:3]] = max(self.reach.get(t[:3], 2), len(t))

    def _symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Single symbols of words in vocabulary spelling, flat, with each word's length."""
        flat, lengths, end = [], [], self.end
        for w in words:
            ended = w.endswith(end) and w != end
            body = w[:-len(end)] if ended else w
            ids = [self.vocab[c] for c in body]
            if ended:
                ids[-1] = self.vocab[body[-1] + end]
            flat += ids
            lengths.append(len(ids))
        return np.array(flat, np.int64), np.array(lengths, np.int64)

    def propose(self, word: str) -> list[int]:
        """Greedy longest match over a word in byte symbols."""
        n, longest, inner, last = len(word), self.longest, self.inner, self.last
        out, i = [], 0
        while True:
            if n - i <= longest and (token := last.get(word[i:])) is not None:
                out.append(token)
                return out
            for j in range(min(n - 1, i + self.reach.get(word[i:i + 3], 2)), i, -1):
                if (token := inner.get(word[i:j])) is not None:
                    out.append(token)
                    i = j
                    break

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the boundary between neighbouring tokens ``a`` and ``b`` alone.

        Looks back in time: at each step, x is the piece of ``a`` and y the
        piece of ``b`` that touched the boundary, and the later-made of the two
        is undone.  The boundary breaks if x and y form a pair that comes due
        before x is taken up on its left or y on its right.  Of equal ranks the
        leftmost pair merges first, so the left neighbour wins a tie over the
        boundary and the boundary wins a tie over the right neighbour.
        """
        x, y = a.copy(), b.copy()
        x_until, y_until = np.full(len(x), NO_RANK), np.full(len(y), NO_RANK)
        good = np.ones(len(x), bool)
        at = np.arange(len(x))
        while len(at):
            due = self.pairs.find(x, y)[0]
            broken = (due < x_until) & ((due < y_until) | (due == y_until) & (due < NO_RANK))
            good[at[broken]] = False
            made_x, made_y = self.made[x], self.made[y]
            on = ~broken & ((made_x >= 0) | (made_y >= 0))
            at, x, y, x_until, y_until, made_x, made_y = (v[on] for v in (at, x, y, x_until, y_until, made_x, made_y))
            undo_x = made_x > made_y
            x_until, y_until = np.where(undo_x, made_x, x_until), np.where(undo_x, y_until, made_y)
            x, y = np.where(undo_x, self.right[x], x), np.where(undo_x, y, self.left[y])
        return good

    def _learn(self, words: list[str]) -> None:
        """Encode new words and remember their token ids and spelled-out tokens."""
        spelled = [w.encode("utf-8").decode("latin-1").translate(self.bytes) for w in words]
        proposed = [self.propose(w) for w in spelled]
        lengths = np.fromiter(map(len, proposed), np.int64, len(proposed))
        flat = np.fromiter((t for p in proposed for t in p), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(words)), lengths)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pair, where = np.unique((flat[inside] << 32) | flat[inside + 1], return_inverse=True)
        wrong = ~self.compatible(pair >> 32, pair & 0xFFFFFFFF)[where]
        failed = np.unique(owner[inside[wrong]]).tolist()
        if failed:
            ids, sizes = merge_sequences(*self._symbols([spelled[k] + self.end for k in failed]), self.pairs)
            for k, part in zip(failed, np.split(ids, np.cumsum(sizes)[:-1])):
                proposed[k] = part.tolist()
        names = self.names
        lengths = np.fromiter(map(len, proposed), np.int64, len(proposed))
        ends = (4 * np.cumsum(lengths)).tolist()
        code = np.fromiter((t for p in proposed for t in p), "<u4", int(lengths.sum())).tobytes()
        self.ids.update(zip(words, [code[a:b] for a, b in zip([0, *ends], ends)]))
        self.spelled.update(zip(words, [" ".join([names[i] for i in p]) for p in proposed]))

    def _words(self, text: str) -> list[str]:
        if not text.isascii():
            # lower case letter by letter: a capital sigma never takes its form for word ends
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.cut.findall(text.lower())

    def encode(self, texts: list[str | None]) -> Iterator[tuple[bytes, str]]:
        """For each text its ids, as little-endian 32-bit integers, and the decoded text."""
        cut: list[list[str]] = []
        for text in texts:
            words: list[str] = []
            if text and self.split_special and self.split_special.search(text):
                for k, part in enumerate(self.split_special.split(text)):
                    words += [part] if k % 2 else self._words(part)
            elif text:
                words = self._words(text)
            cut.append(words)
        if len(self.ids) > CACHED_WORDS:
            self.ids, self.spelled = {}, {}
        for token, i in self.special.items():
            self.ids[token], self.spelled[token] = np.array([i], "<u4").tobytes(), token
        new = list(set().union(*cut).difference(self.ids))
        if new:
            self._learn(new)
        for words in cut:
            yield b"".join(map(self.ids.__getitem__, words)), " ".join(map(self.spelled.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """Tokens of little-endian 32-bit ids joined by spaces, special tokens included."""
        return " ".join([self.names[i] for i in np.frombuffer(ids, "<u4").tolist()])


@lru_cache(maxsize=2)
def codec_for(path: str) -> WordCodec:
    """One codec per Python worker and tokenizer file."""
    return WordCodec(path)


def encode_texts(docs: DataFrame, path: str, text: str = "text", ids: bool = False) -> DataFrame:
    """Every column of ``docs`` but ``text``, with the encoding of the whole text.

    Adds n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit
    integers) and decoded_sha256 (of the decoded text in UTF-8), and with
    ``ids`` also token_ids, that same sequence of integers as binary.  A
    missing text is encoded as an empty one: no tokens.  An input column named
    like an added one is replaced.  ``path`` must be readable on every
    executor.
    """
    added = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
    added |= {"token_ids": pa.binary()} if ids else {}
    kept = [c for c in docs.columns if c != text and c not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(path)
        for batch in batches:
            for a, b in slices(batch.column(0)):
                part = batch.slice(a, b - a)
                rows = []
                for code, decoded in codec.encode(part.column(0).to_pylist()):
                    row = (len(code) // 4, hashlib.sha256(code).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
                    rows.append((*row, code) if ids else row)
                new = [pa.array(x, t) for x, t in zip(zip(*rows), added.values())]
                yield pa.record_batch([*part.columns[1:], *new], [*kept, *added])

    rows = docs.select(F.col(f"`{text}`"), *[F.col(f"`{c}`") for c in kept])
    schema = rows.drop(text).schema
    for name, kind in (("n_tokens", "long"), ("ids_sha256", "string"), ("decoded_sha256", "string"), ("token_ids", "binary")):
        if name in added:
            schema = schema.add(name, kind)
    return rows.mapInArrow(run, schema)

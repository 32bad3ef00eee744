"""Token counts of whole texts under a SentencePiece BPE vocabulary.

Texts are cut into pre-tokens (a run of spaces and the word behind it) that no
merge crosses.  The distinct pre-tokens of a batch are merged together as
ragged arrays (``merging.merge_sequences``), and a text's count is the sum over
its pre-tokens of the surviving symbols; a character outside the vocabulary
counts one token for each of its UTF-8 bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlog.llm.arrow import slices, with_columns
from flightlog.llm.merging import PairTable, merge_sequences

SPACE = "▁"  # how the vocabulary writes a space
CACHED_WORDS = 400_000  # pre-tokens whose count a Python worker remembers; the memory stays bounded


class PieceCounter:
    """Counts the tokens of texts under one SentencePiece BPE model with byte fallback.

    Supports models without text normalisation that add a leading space.
    """

    def __init__(self, model_path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        if model.normalize(" a  ﬁ\n") != f"{SPACE}{SPACE}a{SPACE}{SPACE}ﬁ\n":
            raise ValueError("only models without normalisation and with a leading space are supported")
        size = model.get_piece_size()
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in range(size)]
        pieces = {model.id_to_piece(i): i for i in range(size) if not special[i]}
        # Symbols are piece ids; characters that occur only inside longer pieces get ids behind them.
        self.symbols = dict(pieces)
        for c in sorted({c for p in pieces for c in p} - pieces.keys()):
            self.symbols[c] = size + len(self.symbols)
        order = {p: k for k, p in enumerate(sorted(pieces, key=lambda p: -model.get_score(pieces[p])))}
        found = [(self.symbols[p[:k]], self.symbols[p[k:]], order[p], i)
                 for p, i in pieces.items() for k in range(1, len(p)) if p[:k] in self.symbols and p[k:] in self.symbols]
        self.pairs = PairTable(*np.array(found, np.int64).reshape(-1, 4).T)
        # Characters outside the vocabulary get ids from here on; they never merge.
        self.unknown = 1 << 25
        self.pieces = pieces
        alone = "".join(c for c in "\n\t\r" if not any(c in p for p in pieces))
        self.cut = re.compile(f" *[^ {alone}]+| +|[{alone}]" if alone else " *[^ ]+| +")
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("pieces with a space behind a letter are not supported")
        self.known: dict[str, int] = {}

    def _learn(self, words: list[str]) -> None:
        """Merge new pre-tokens together and remember their counts."""
        text = "".join(words).replace(" ", SPACE)
        chars, where = np.unique(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), return_inverse=True)
        ids = np.array([self.symbols.get(chr(c), self.unknown + c) for c in chars.tolist()], np.int64)
        symbols, lengths = merge_sequences(ids[where], np.fromiter(map(len, words), np.int64, len(words)), self.pairs)
        code = symbols - self.unknown
        tokens = np.where(code < 0, 1, 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))
        ends = np.cumsum(lengths)
        total = np.concatenate(([0], np.cumsum(tokens)))
        self.known.update(zip(words, (total[ends] - total[ends - lengths]).tolist()))

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; none for a missing or empty one."""
        cut = [self.cut.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        new = list(set().union(*cut).difference(self.known))
        if new:
            self._learn(new)
        return [sum(map(self.known.__getitem__, words)) for words in cut]


@lru_cache(maxsize=2)
def counter_for(model_path: str) -> PieceCounter:
    """One counter per Python worker and model."""
    return PieceCounter(model_path)


def count_tokens(docs: DataFrame, model_path: str, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) of every whole text.

    A missing text counts as an empty one: no bytes, no tokens.  Rows keep
    their number; repeated keys and texts are counted each.  ``model_path``
    must be readable on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_for(model_path)
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                tokens = pa.array(counter.count(part.column(1).to_pylist()), pa.int64())
                yield pa.record_batch([part.column(0), part.column(2), tokens], ["key", "n_bytes", "n_tokens"])

    rows = docs.select(
        F.col(key).alias("key"), F.col(text).alias("text"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"),
    )
    counted = rows.mapInArrow(run, with_columns(rows, "key", "n_bytes bigint, n_tokens bigint"))
    return counted.select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))

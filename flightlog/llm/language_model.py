"""Log-probability of texts under a word n-gram model held in a log-frequency Bloom filter.

Counts of words and word runs are kept on a logarithmic scale: a run seen n
times has a level near log n.  The filter stores the run once for each level up
to its own, so its level is found by asking for 1, 2, 3... until one is missing.

Words and runs are known by 64-bit hashes, never as text; those of single words
are odd.  Among ten million words, two share a hash with a chance of six in a
million.

The filter grows with the corpus.  It is built as slices of fixed size, each by
one task, and broadcast in pieces of at most ``PIECE_BYTES``: the texts are read
once for each piece, and levels found so far travel with the rows.

The exact counts of single words serve the baseline score beside it.  Frequent
words are broadcast, as many as ``FREQUENT``; the rest meet their counts in a
join, which no frequent word can then overload.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlog.llm.arrow import slices
from flightlog.llm.words import lower_ascii, sums
from flightlog.session import store

ORDER = 2  # words in the longest run
BASE = 1.5  # counts of one level lie within this factor
STRENGTH = 20.0  # weight of the shorter run's estimate, in occurrences
SLICE_BITS = 1 << 20
ITEM_BITS = 12  # filter bits for each stored level
HASHES = 4  # bits that a stored level sets, all in one 64-bit block
PIECE_BYTES = 128 << 20  # filter broadcast at once
FREQUENT = 500_000  # words whose exact counts are broadcast
LEVELS = 100  # a count of 2**58
BEGIN, END = 1, 3  # stand for the ends of a text among the word hashes
LEVEL_BITS = 127  # of a run's hash, left to its level while the filter is built
LOWER = lower_ascii()


def thresholds() -> np.ndarray:
    """The least count of each level from 1 on."""
    return np.ceil(BASE ** np.arange(LEVELS + 1) - 1e-9)


def estimates() -> np.ndarray:
    """The count that each level from 0 on stands for: the mean of the whole numbers in it."""
    least = thresholds()
    return np.concatenate([[0], (least[:-1] + np.maximum(least[1:] - 1, least[:-1])) / 2])


def _mix(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of two numbers, for arrays."""
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x += np.uint64(b) if isinstance(b, int) else b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    return x


def _hashed(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's lower-cased words between a begin and an end mark, where each text begins and ends, and places in it."""
    import xxhash

    words = [(t or b"").translate(LOWER).split() for t in texts]
    ends = np.concatenate([[0], np.cumsum([len(w) + 2 for w in words], dtype=np.int64)])
    place = np.arange(ends[-1]) - np.repeat(ends[:-1], np.diff(ends))
    found = np.full(ends[-1], BEGIN, np.uint64)
    found[ends[1:] - 1] = END
    inner = place > 0
    inner[ends[1:] - 1] = False
    found[inner] = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words)), np.uint64, int(inner.sum())) | np.uint64(1)
    return found, ends, place


def _grams(word: np.ndarray, place: np.ndarray, order: int) -> list[np.ndarray]:
    """For n = 1 to ``order``, the hash of the run of n words that ends at each place; 0 where the text begins later."""
    found = [word]
    for n in range(1, order):
        longer = np.zeros_like(word)
        longer[1:] = _mix(found[-1][:-1], word[1:]) & ~np.uint64(1)
        longer[place < n] = 0
        found.append(longer)
    return found


def _spots(gram: np.ndarray, level: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The 64-bit block of its slice that holds a run's level, and the bits set there."""
    h = _mix(gram & ~np.uint64(LEVEL_BITS), level)
    block = (h & np.uint64(SLICE_BITS // 64 - 1)).astype(np.int64)
    return block, [h >> np.uint64(58 - 6 * k) & np.uint64(63) for k in range(HASHES)]


def _slice_of(gram: np.ndarray, n_slices: int) -> np.ndarray:
    return ((gram >> np.uint64(32)) * np.uint64(n_slices) >> np.uint64(32)).astype(np.int64)


def filter_slice(gram: np.ndarray, level: np.ndarray) -> np.ndarray:
    """The blocks of a slice that holds these runs."""
    flags = np.zeros(SLICE_BITS, bool)
    for k in range(1, int(level.max(initial=0)) + 1):
        block, bits = _spots(gram[level >= k], k)
        for bit in bits:
            flags[block * 64 + bit.astype(np.int64)] = True
    return np.packbits(flags, bitorder="little").view(np.uint64)


def levels(gram: np.ndarray, blocks: np.ndarray, first: int, n_slices: int) -> np.ndarray:
    """The level of every run, by the slices from ``first`` on; 0 for runs that are not stored or belong to another slice."""
    per_slice = SLICE_BITS // 64
    start = (_slice_of(gram, n_slices) - first) * per_slice
    found = np.zeros(len(gram), np.uint8)
    left = np.flatnonzero((start >= 0) & (start < len(blocks)))
    gram, start = gram[left], start[left]
    for k in range(1, LEVELS + 1):
        block, bits = _spots(gram, k)
        mask = np.zeros(len(gram), np.uint64)
        for bit in bits:
            mask |= np.uint64(1) << bit
        held = blocks[start + block] & mask == mask
        left, gram, start = left[held], gram[held], start[held]
        if not len(left):
            break
        found[left] = k
    return found


@dataclass
class LanguageModel:
    """What scoring needs of the training texts."""

    tokens: int  # end marks included
    distinct: int  # the end mark included
    texts: int
    words: DataFrame | None  # word (hash), n
    filter: DataFrame | None  # slice, blocks
    slices: int
    order: int


def learn(docs: DataFrame, text: str = "text", order: int = ORDER) -> LanguageModel:
    """The model of all whole texts of ``docs``; missing texts are empty ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0)):
                word, _, place = _hashed(batch.column(0)[a:b].to_pylist())
                for n, grams in enumerate(_grams(word, place, order)):
                    found, times = np.unique(grams[place >= n], return_counts=True)
                    yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(times)], ["gram", "n"])

    partial = docs.select(F.col(text).cast("binary")).mapInArrow(count, "gram bigint, n bigint")
    grams = partial.groupBy("gram").agg(F.sum("n").alias("n"))
    level = (F.floor(F.log(BASE, F.col("n")) + 1e-9) + 1).cast("bigint")
    inner = (F.col("gram").bitwiseAND(F.lit(1)) == 1) & ~F.col("gram").isin(BEGIN, END)
    seen = Observation()
    grams = store(grams.observe(
        seen, F.sum(level).alias("items"), F.count_if(inner).alias("distinct"), F.sum(F.when(inner, F.col("n"))).alias("words"),
        F.sum(F.when(F.col("gram") == END, F.col("n"))).alias("texts")), "word-runs")
    total = {name: value or 0 for name, value in seen.get.items()}
    n_slices = max(1, -(-total["items"] * ITEM_BITS // SLICE_BITS))

    def build(key: tuple, group: pa.Table) -> pa.Table:
        packed = group["packed"].to_numpy().view(np.uint64)
        blocks = filter_slice(packed, packed & np.uint64(LEVEL_BITS))
        return pa.table({"slice": pa.array([key[0].as_py()], pa.int64()), "blocks": pa.array([blocks.tobytes()], pa.binary())})

    packed = F.col("gram").bitwiseAND(F.lit(~LEVEL_BITS)).bitwiseOR(level)  # half of what is shuffled
    part = F.shiftright(F.shiftrightunsigned("packed", 32) * F.lit(n_slices).cast("bigint"), 32).alias("slice")
    ordered = grams.select(packed.alias("packed")).sortWithinPartitions("packed")  # neighbours are alike and shuffle as fewer bytes
    built = ordered.groupBy(part).applyInArrow(build, "slice bigint, blocks binary")
    words = grams.where(inner).select(F.col("gram").alias("word"), "n")
    return LanguageModel(total["words"] + total["texts"], total["distinct"] + (total["texts"] > 0), total["texts"], words,
                         store(built, "word-filter"), n_slices, order)


def _log_probability(found: np.ndarray, place: np.ndarray, model: LanguageModel) -> np.ndarray:
    """log10 of each token's probability, 0 for begin marks.

    The estimate from a run of n words is smoothed with that from the n - 1
    last of them, which weighs as much as ``STRENGTH`` occurrences.
    """
    count = estimates()[found]
    p = (count[0] + 1) / (model.tokens + model.distinct + 1)
    for n in range(1, len(found)):
        before = np.concatenate([[0], count[n - 1][:-1]])
        longer = (np.minimum(count[n], before) + STRENGTH * p) / (before + STRENGTH)
        p = np.where(place >= n, longer, p)
    return np.where(place > 0, np.log10(p), 0.0)


def _probe(rows: DataFrame, model: LanguageModel, blocks, first: int, known=None) -> DataFrame:
    """Adds the levels that one piece of the filter holds; given the ``known`` words, scores the rows with them.

    ``blocks`` and ``known`` are broadcasts; ``known`` is a sorted array of word
    hashes and one of their counts.
    """
    model = replace(model, words=None, filter=None)  # what tasks need
    added = ("n_tokens bigint, n_known bigint, base double, score double, rare array<bigint>" if known
             else "text binary, levels binary")
    earlier = "levels" in rows.columns

    def scores(part: pa.RecordBatch, word: np.ndarray, ends: np.ndarray, place: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
        hashes, counts = known.value
        at = np.minimum(np.searchsorted(hashes, word), len(hashes) - 1)
        count = np.where(hashes[at] == word, counts[at], 0)
        rare = (count == 0) & (place > 0)
        upto = np.concatenate([[0], np.cumsum(rare)])[ends]
        return pa.record_batch([
            part.column(0), pa.array(np.diff(ends) - 1), pa.array(sums((count > 0).astype(np.int64), ends)),
            pa.array(sums(np.log10(count + 1.0), ends)), pa.array(sums(_log_probability(found, place, model), ends)),
            pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(word[rare].view(np.int64))),
        ], ["row", "n_tokens", "n_known", "base", "score", "rare"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                word, ends, place = _hashed(part.column(1).to_pylist())
                found = np.stack([levels(g, blocks.value, first, model.slices) for g in _grams(word, place, model.order)])
                if earlier:
                    found += np.concatenate([np.frombuffer(x, np.uint8).reshape(model.order, -1) for x in part.column(2).to_pylist()], 1)
                if known:
                    yield scores(part, word, ends, place, found)
                else:
                    held = [found[:, i:j].tobytes() for i, j in zip(ends, ends[1:])]
                    yield pa.record_batch([part.column(0), part.column(1), pa.array(held, pa.binary())], ["row", "text", "levels"])

    return rows.mapInArrow(run, T.StructType([rows.schema["row"], *T.StructType.fromDDL(added).fields]))


def _frequent(model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the most frequent words and of the end mark, sorted, with their counts; the begin mark counts nothing."""
    top = model.words.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    hashes = np.concatenate([np.array([BEGIN, END], np.uint64), top["word"].to_numpy().view(np.uint64)])
    order = np.argsort(hashes)
    return hashes[order], np.concatenate([[0, model.texts], top["n"].to_numpy()])[order]


def score(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep``, n_tokens, n_known, base_score and score of every row.

    Tokens are the words and one end mark.  n_known counts those that the
    training texts hold; base_score adds up their log10 probabilities from exact
    single-word counts with one added, score those of the n-gram model.  A
    missing text is an empty one.  Repeated rows are scored each for itself.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.struct(*keep).alias("row"), F.col(text).cast("binary").alias("text"))
    per_slice, per_piece = SLICE_BITS // 64, PIECE_BYTES * 8 // SLICE_BITS
    known = context.broadcast(_frequent(model))
    for first in range(0, model.slices, per_piece):
        end = min(model.slices, first + per_piece)
        held = np.zeros((end - first, per_slice), np.uint64)  # PIECE_BYTES at most
        for r in model.filter.where(F.col("slice").between(first, end - 1)).toLocalIterator():
            held[r.slice - first] = np.frombuffer(r.blocks, np.uint64)
        blocks = context.broadcast(held.ravel())
        if end < model.slices:
            rows = store(_probe(rows, model, blocks, first), "levels")
        else:
            rows = store(_probe(rows, model, blocks, first, known).withColumn("id", F.monotonically_increasing_id()), "scores")
        blocks.unpersist()
    known.unpersist()
    rare = rows.select("id", F.explode("rare").alias("word")).join(model.words, "word")
    rare = rare.groupBy("id").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_base"))
    total = float(model.tokens + model.distinct + 1)
    return rows.join(rare, "id", "left").select(
        "row.*", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(total))).alias("base_score"), "score")

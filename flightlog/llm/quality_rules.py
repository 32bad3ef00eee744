"""Quality rules with a ledger of failure bits.

Each text is measured once and each rule evaluated once.  The ledger keeps the
measurements and one failure bit per rule, so a new policy (a named set of
rules) or an ablation (what each rule rejects on its own) reads only the
ledger and never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlog.llm.arrow import slices, with_columns


WINDOW = 8  # words in a window whose repeats count
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
LETTERS = CAPITALS + CAPITALS.lower()

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_letters",
            "n_echo_words", "n_distinct_words"]


@dataclass(frozen=True)
class Rule:
    """A named condition over the measurements under which a text fails."""

    name: str
    fails: str


# The position of a rule is its bit in the ledger: add rules at the end, and
# give a changed rule a new place.
RULES = [
    Rule("few_words", "n_words < 20"),
    Rule("repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    Rule("many_symbols", "20 * n_symbols > word_chars"),
    Rule("mostly_capitals", "n_letters >= 20 and 2 * n_capitals > n_letters"),
    Rule("repeated_lines", "n_lines >= 4 and 2 * n_dup_lines > n_lines"),
    Rule("echoed_words", "100 * n_echo_words > 30 * n_words"),
]

# Versions stay as they were published; a new judgement is a new version.
POLICIES = {
    "base": ["few_words", "repeated_windows"],
    "v1": ["few_words", "repeated_windows", "many_symbols", "mostly_capitals", "repeated_lines", "echoed_words"],
}


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows that occur twice or more in the text, first occurrences included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    code = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    code ^= code >> np.uint64(29)
    mixed = np.zeros(n, np.uint64)
    for k in range(window):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + code[k:k + n]
        mixed ^= mixed >> np.uint64(32)
    order = np.argsort(mixed, kind="stable")
    same = mixed[order[1:]] == mixed[order[:-1]]
    if not same.any():
        return 0
    found = np.zeros(len(words) + 1, np.int64)
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    starts = np.flatnonzero(again)
    np.add.at(found, starts, 1)
    np.add.at(found, starts + window, -1)
    return int((np.cumsum(found) > 0).sum())


def measure(data: bytes) -> tuple[int, ...]:
    """``MEASURES`` of one text in UTF-8.

    Echo words equal the word before them; duplicate lines equal an earlier
    line; lines without a word do not count; letters and capitals are ASCII.
    """
    words = data.split()
    solid = data.translate(None, SPACES)
    chars = len(solid.decode("utf-8", "replace"))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), chars, len(data) - len(data.translate(None, SYMBOLS)), len(lines), len(lines) - len(set(lines)),
            repeated_words(words), len(data) - len(data.translate(None, CAPITALS)),
            len(data) - len(data.translate(None, LETTERS)), sum(map(eq, words[1:], words)), len(set(words)))


def failure_bits(rules: list[Rule] = RULES) -> Column:
    """One bit per failed rule, the first rule lowest."""
    bits = F.lit(0).cast("bigint")
    for k, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << k)).otherwise(0).cast("bigint"))
    return bits


def rule_mask(names: list[str], rules: list[Rule] = RULES) -> int:
    """The bits of the named rules."""
    place = {r.name: k for k, r in enumerate(rules)}
    return sum(1 << place[n] for n in set(names))


def build_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """``key``, the measurements and ``failures`` (a bigint of rule bits) of every row.

    Words are runs of characters other than ASCII white space; a missing text
    has none.  One row per input row, repeated keys and texts included.  Write
    the result as a table to apply later policies without the texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                rows = [measure(t or b"") for t in part.column(1).to_pylist()]
                yield pa.record_batch([part.column(0), *[pa.array(x, pa.int64()) for x in zip(*rows)]], ["key", *MEASURES])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    measured = rows.mapInArrow(run, with_columns(rows, "key", ", ".join(f"{m} bigint" for m in MEASURES)))
    return measured.select(F.col("key").alias(key), *MEASURES, failure_bits(rules).alias("failures"))


def passes(version: str, rules: list[Rule] = RULES, policies: dict[str, list[str]] = POLICIES) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(rule_mask(policies[version], rules))) == 0


def keep_passing(docs: DataFrame, version: str, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass a policy, in one pass and without a shuffle."""
    ledger = build_ledger(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text).alias("text")), "row")
    return ledger.where(passes(version)).select("row.*")


def ablate(ledger: DataFrame, version: str, rules: list[Rule] = RULES,
           policies: dict[str, list[str]] = POLICIES) -> DataFrame:
    """For each rule of a policy: rule, n_failed, and n_only (rows that would pass without that rule).

    Rows first collapse to one count per combination of bits, so the ledger is
    read once whatever the number of rules.
    """
    names = policies[version]
    mask = F.lit(rule_mask(names, rules))
    combined = ledger.groupBy(F.col("failures").bitwiseAND(mask).alias("bits")).agg(F.count("*").alias("n"))
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(rule_mask([n], rules)).cast("bigint").alias("bit")) for n in names]))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        combined.select("bits", "n", each.alias("r")).groupBy(F.col("r.rule").alias("rule"))
        .agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_failed"),
             F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only"))
    )

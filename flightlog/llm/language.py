"""Language identification by compression.

Each language has a zstandard dictionary of raw sample text.  A text is cut
into chunks, every chunk is compressed with each dictionary, and the language
with the smallest total wins: its dictionary already held most of the text's
letter sequences.  A win by a narrow margin is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlog.llm.arrow import slices, with_columns

UNKNOWN = "und"
SAMPLE_DOCUMENTS = 96  # texts behind each dictionary
SAMPLE_BYTES = 32_768  # size of each dictionary
CHUNK = 2_048  # bytes compressed at a time, so that the dictionary counts through the whole text
LEVEL = 6  # lower levels search the dictionary too coarsely and lose accuracy
NARROW = 0.01  # least share by which the best size must undercut the second

# Case, digits and ASCII punctuation say nothing about the language.
SILENT = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def letters(text: str) -> bytes:
    """A text in lower case, with spaces for ASCII characters other than letters."""
    return text.lower().encode("utf-8", "replace").translate(SILENT)


def learn_dictionaries(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                       documents: int = SAMPLE_DOCUMENTS, size: int = SAMPLE_BYTES) -> dict[str, bytes]:
    """Sample text of each language, at most ``size`` bytes from at most ``documents`` rows.

    Rows are picked by a hash of their key, so reruns agree.  Rows with a
    missing or empty text or a missing language take no part.
    """
    order = Window.partitionBy(lang).orderBy(F.xxhash64(F.col(key)), F.col(key))
    known = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    picked = known.select(lang, key).withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= documents).select(key)
    share = size // documents
    # From the middle of each text: openings are often alike.
    middle = F.greatest(F.lit(1), (F.length(text) / 2 - share / 2).cast("int"))
    rows = known.join(F.broadcast(picked), key, "left_semi").select(lang, key, F.substring(F.col(text), middle, F.lit(share)))
    out: dict[str, list[str]] = {}
    for name, _, sample in sorted(rows.collect(), key=lambda r: (r[0], str(r[1]))):
        out.setdefault(name, []).append(sample)
    return {name: letters(" ".join(parts))[:size] for name, parts in out.items()}


class Compressors:
    """One compressor per language, with its dictionary prepared once."""

    def __init__(self, dictionaries: dict[str, bytes]):
        import zstandard as zstd

        self.names = sorted(dictionaries)
        self.by_name = []
        for name in self.names:
            prepared = zstd.ZstdCompressionDict(dictionaries[name], dict_type=zstd.DICT_TYPE_RAWCONTENT)
            prepared.precompute_compress(level=LEVEL)
            self.by_name.append(zstd.ZstdCompressor(level=LEVEL, dict_data=prepared, write_content_size=False, write_dict_id=False))

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score (0 to 1, higher is surer) and whether the margin is too narrow to trust."""
        if not text or not self.names or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        data = letters(text)
        chunks = [data[i:i + CHUNK] for i in range(0, len(data), CHUNK)]
        sizes = sorted((sum(len(c.compress(x)) for x in chunks), name) for c, name in zip(self.by_name, self.names))
        if len(sizes) == 1:
            return sizes[0][1], 1.0, False
        best, second = sizes[0][0], sizes[1][0]
        margin = (second - best) / second
        return sizes[0][1], 0.5 + min(0.5, 2 * margin), margin < NARROW


def identify(docs: DataFrame, dictionaries: dict[str, bytes], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, lang_pred, score and rejected for every whole text.

    A text that is missing or has no letter is ``und`` with score 0 and
    rejected; so is every text when nothing was learned.  Equal sizes go to
    the language that sorts first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = Compressors(dictionaries)
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                found = [compressors.classify(t) for t in part.column(1).to_pylist()]
                columns = [pa.array(x, t) for x, t in zip(zip(*found), (pa.string(), pa.float64(), pa.bool_()))]
                yield pa.record_batch([part.column(0), *columns], ["key", "lang_pred", "score", "rejected"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, with_columns(rows, "key", "lang_pred string, score double, rejected boolean")).withColumnRenamed("key", key)

"""Secret scans over every version of every file, each content scanned once.

Versions are addressed by the SHA-256 of their content.  A ledger keeps, for
every pair of content and rule version, the spans found.  A scan looks only at
pairs that the ledger lacks, appends them, and joins the ledger's findings back
to all paths that hold the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from flightlog.llm.tables import spare_name
from flightlog.session import checkpoint_root


@dataclass(frozen=True)
class SecretRule:
    """A pattern whose matches count when their group ``value`` is long enough.

    A changed pattern needs a new version, which makes all contents unseen.
    """

    kind: str
    version: int
    pattern: str
    value: int
    least: int


RULES = [
    SecretRule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", 1, r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
]

FILTER_BITS = 1 << 26  # 8 MB on every executor, however many contents are new

LEDGER = "blob string, kind string, version int, spans array<struct<start:int,end:int>>"


def content_address(text: Column) -> Column:
    """SHA-256 of a text; a missing text is an empty one."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``, created empty if there is none yet."""
    fields = [f"cast(null as {t}) as {n}" for n, t in (f.split(" ", 1) for f in LEDGER.split(", "))]
    spark.range(0).selectExpr(*fields).write.mode("ignore").parquet(path)
    return spark.read.schema(LEDGER).parquet(path)


def find_spans(blobs: DataFrame, rules: list[SecretRule]) -> DataFrame:
    """blob, kind, start and end of every finding in ``blobs`` (blob, text, and kinds to look for).

    Offsets count characters from 0, the end excluded.  Only the lengths of
    matches and of the gaps between them leave the text.
    """
    cuts = []
    for rule in rules:
        pattern = F.lit(rule.pattern)
        lengths = F.arrays_zip(
            F.transform(F.split("text", rule.pattern, -1), F.length).alias("gap"),
            F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.length).alias("size"),
            F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.value)), F.length).alias("value"),
        )
        wanted = F.array_contains("kinds", rule.kind) & F.regexp_like("text", pattern)
        cuts.append(F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.least).alias("least"), F.when(wanted, lengths).alias("parts")))
    # The outer forms keep the patterns from being tried on texts before the
    # join that leaves only unseen contents.
    by_kind = blobs.select("blob", F.explode_outer(F.array(*cuts)).alias("cut"))
    found = by_kind.select("blob", "cut.kind", "cut.least", F.posexplode_outer("cut.parts").alias("at", "m")).where("at is not null")
    upto = Window.partitionBy("blob", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.coalesce("m.size", F.lit(0))  # behind the last match there is only a gap
    spans = found.select("blob", "kind", F.sum(F.col("m.gap") + size).over(upto).cast("int").alias("end"),
                         F.col("m.size").alias("size"), (F.col("m.value") >= F.col("least")).alias("counts"))
    return spans.where("counts").select("blob", "kind", (F.col("end") - F.col("size")).alias("start"), "end")


def only_unseen(texts: DataFrame, pending: DataFrame) -> DataFrame:
    """``texts`` (blob, text) without nearly all rows whose blob is not in ``pending``; no wanted row is lost.

    A broadcast bitmap of fixed size has one bit for each hash of a wanted
    content, so texts already scanned are dropped where they are read.  A known
    text that shares its bit with a new one passes.
    """
    slot = F.pmod(F.xxhash64("blob"), F.lit(FILTER_BITS)) + 1  # the bitmap functions count from 1
    page, bit = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    wanted = pending.groupBy(page.alias("page")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    met = texts.withColumn("page", page).join(F.broadcast(wanted), "page")
    return met.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select("blob", "text")


def scan(versions: DataFrame, ledger: str, key: str = "doc_id", text: str = "text",
         rules: list[SecretRule] = RULES) -> DataFrame:
    """``key``, blob and spans (kind, start, end; by start, then in rule order) of every row.

    ``ledger`` is a shared folder; a second scan with the same ledger reads
    only new contents.  Rows may share a ``key`` or lack one.  Rows without a
    finding have an empty list.
    """
    spark = versions.sparkSession
    checkpoint_root(spark)
    paths = versions.select(F.col(key).alias("key"), content_address(F.col(text)).alias("blob")).checkpoint(eager=True)
    wanted = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    seen = read_ledger(spark, ledger).groupBy("blob").agg(F.collect_set(F.struct("kind", "version")).alias("done"))
    pending = (
        paths.select("blob").distinct().join(seen, "blob", "left")
        .select("blob", F.array_except(wanted, F.coalesce("done", F.array().cast("array<struct<kind:string,version:int>>"))).alias("open"))
        .where(F.size("open") > 0).checkpoint(eager=True)
    )
    # Copies collapse where they are read, so a common content does not gather in one task.
    texts = only_unseen(versions.select(content_address(F.col(text)).alias("blob"), F.col(text).alias("text")), pending)
    contents = texts.groupBy("blob").agg(F.first("text").alias("text"))
    blobs = contents.join(pending, "blob").select("blob", "text", F.col("open.kind").alias("kinds"))
    spans = find_spans(blobs, rules).groupBy("blob", "kind").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    rows = pending.select("blob", F.explode("open").alias("o")).select("blob", "o.kind", "o.version").join(spans, ["blob", "kind"], "left")
    none = F.array().cast("array<struct<start:int,end:int>>")
    rows.select("blob", "kind", "version", F.coalesce("spans", none).alias("spans")).write.mode("append").parquet(ledger)

    order = {r.kind: k for k, r in enumerate(rules)}
    current = F.lit(False)
    for r in rules:
        current = current | (F.col("kind") == r.kind) & (F.col("version") == r.version)
    place = F.element_at(F.create_map(*[F.lit(x) for pair in order.items() for x in pair]), F.col("kind"))
    findings = (
        read_ledger(spark, ledger).where(current & (F.size("spans") > 0))
        .select("blob", "kind", place.alias("place"), F.explode("spans").alias("s"))
        .groupBy("blob").agg(F.array_sort(F.collect_list(F.struct("s.start", "place", "s.end", "kind"))).alias("spans"))
    )
    empty = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    listed = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return paths.join(findings, "blob", "left").select(F.col("key").alias(key), "blob", F.coalesce(listed, empty).alias("spans"))


def redact(docs: DataFrame, found: Column, text: str = "text", rules: list[SecretRule] = RULES,
           mark: str = "[REDACTED]") -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by ``mark`` where ``found`` holds; names in front of them stay.

    Each rule cuts the text at its matches once, so the work stays in
    proportion to the text however many secrets it holds.  Columns may have any name.
    """
    flag, cut = spare_name(docs, "_found"), spare_name(docs, "_pieces")
    docs = docs.withColumn(flag, F.coalesce(found, F.lit(False)))
    for r in rules:
        whole = F.regexp_extract_all(text, F.lit(r.pattern), F.lit(0))
        value = F.regexp_extract_all(text, F.lit(r.pattern), F.lit(r.value))
        pieces = F.when(F.col(flag), F.arrays_zip(F.split(text, r.pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value")))
        docs = docs.withColumn(cut, pieces)
        name = "substring(p.whole, 1, length(p.whole) - length(p.value))"
        rebuilt = F.expr(  # behind the last match there is only a gap
            f"transform({cut}, p -> concat(p.gap, if(length(p.value) >= {r.least}, concat({name}, '{mark}'), coalesce(p.whole, ''))))")
        docs = docs.withColumn(text, F.when(F.col(flag), F.array_join(rebuilt, "")).otherwise(F.col(text)))
    return docs.drop(flag, cut)

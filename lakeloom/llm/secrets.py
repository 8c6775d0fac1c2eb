"""Secrets in documents, told from examples by who else has them.

A credential that belongs to one owner shows up in that owner's repositories only, while the
keys of manuals and templates are copied everywhere. So every candidate value is hashed and
counted by distinct repositories and owners over the whole corpus. The counts also find secrets
that no pattern gives away: a bare random string is one if the same value is assigned to a
password or token elsewhere and only few owners have it.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.shared import beside_other_columns, read_table, row_key, staged

#: Kinds in the order in which spans with one start are listed; the last is found by its value.
KINDS = ("assign", "access", "hex", "bare")
EXAMPLE_OWNERS = 5  #: a value that this many owners have is an example

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_BARE = re.compile(r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*[0-9])[A-Za-z0-9+/_.=-]{20,}")

_SPANS = "array<struct<start:int,rank:int,end:int,value:string>>"


def candidates(text: str) -> list[dict]:
    """Spans that may be secrets, by start and kind, with a digest of the value of each."""
    found = [(m.start(), 0, m.end(), m.group(2)) for m in _ASSIGN.finditer(text) if len(m.group(2)) >= 6]
    found += [(m.start(), rank, m.end(), m.group()) for rank, pattern in ((1, _ACCESS), (2, _HEX))
              for m in pattern.finditer(text)]
    base = sorted(x[:3] for x in found)
    at = 0
    for m in _BARE.finditer(text):
        while at < len(base) and base[at][2] <= m.start():
            at += 1
        if not any(start < m.end() and end > m.start() for start, _, end in base[at:at + 3]):
            found.append((m.start(), 3, m.end(), m.group()))
    return [{"start": start, "rank": rank, "end": end, "value": hashlib.sha256(value.encode()).hexdigest()[:32]}
            for start, rank, end, value in sorted(found)]


def find_candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", repository: str = "source",
                    owner: str = "source") -> DataFrame:
    """Per row of ``docs``: its key, ``row_key``, ``repository``, ``owner`` and ``found`` spans.

    A null text has none. A row without repository or owner counts for an unnamed one.
    """

    def run(batches):
        for batch in batches:
            found = [candidates(t) if t else [] for t in batch.column("text").to_pylist()]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()),
                                       ("value", pa.string())]))
            rest = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(found, type=kind)],
                                             names=[*rest, "found"])

    rows = docs.select(F.col(key).alias("key"), row_key(key, text).alias("row_key"),
                       F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
                       F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, row_key string, repository string, owner string, found {_SPANS}")


def ownership(found: DataFrame) -> DataFrame:
    """Per value: in how many repositories and with how many owners it occurs, whether a pattern
    marks it as a secret somewhere, and whether that makes it a ``live`` one or an example."""
    uses = found.select("repository", "owner", F.explode("found").alias("s")).groupBy(
        F.col("s.value").alias("value"), "repository", "owner").agg(F.min("s.rank").alias("rank"))
    return uses.groupBy("value").agg(
        F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners"),
        (F.min("rank") < 3).alias("marked"),
    ).withColumn("live", F.col("marked") & (F.col("owners") < EXAMPLE_OWNERS))


def judged_spans(found: DataFrame) -> DataFrame:
    """Per ``row_key`` that has secrets: ``spans`` with start, rank of the kind, end and ``live``.

    All marked spans are kept; bare values only where the corpus shows that they are live.
    """
    uses = found.where(F.size("found") > 0).dropDuplicates(["row_key"]).select("row_key", F.explode("found").alias("s"))
    judged = uses.select("row_key", "s.*").join(ownership(found).select("value", "live"), "value")
    return judged.where("rank < 3 or live").groupBy("row_key").agg(
        F.sort_array(F.collect_list(F.struct("start", "rank", "end", "live"))).alias("spans"))


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace the live secrets in ``text`` by ``mask``; examples, all rows and columns stay."""
    found = staged(find_candidates(docs), "secrets")
    live = judged_spans(found).select("row_key", F.filter("spans", lambda s: s["live"]).alias("spans"))
    live = live.where(F.size("spans") > 0).select(F.col("row_key").alias("_row"), F.col("spans").alias("_spans"))

    @F.pandas_udf("string")
    def masked(texts, spans):
        def one(text, cuts):
            if text is None or cuts is None:
                return text
            out, at = [], 0
            for cut in cuts:
                if cut["start"] >= at:
                    out += [text[at:cut["start"]], mask]
                at = max(at, cut["end"])
            return "".join(out) + text[at:]
        return texts.combine(spans, one)

    def redacted(rows: DataFrame) -> DataFrame:
        keyed = rows.withColumn("_row", row_key("doc_id", "text")).join(live, "_row", "left")
        return keyed.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(masked("text", "_spans")))

    return beside_other_columns(docs, redacted, "doc_id", "text")


def _listed(spans):
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each pattern it has, and all spans with those added."""
    found = staged(find_candidates(read_table(spark, folder, "documents")), "secrets")
    base = F.filter("found", lambda s: s["rank"] < 3)
    kinds = F.transform("found", lambda s: s["rank"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)]
    rows = found.select(F.col("key").alias("doc_id"), "row_key", *counts, F.sha2(_listed(base), 256).alias("base_sha256"))
    spans = judged_spans(found).select(
        "row_key", _listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
    return rows.join(spans, "row_key", "left").drop("row_key").fillna({"spans": "", "n_live": 0})

"""Web archives: pages written as WARC records, and records read back in parallel.

Archives are plain text files whose records end with two line breaks, so Spark's text source
writes them, and reads them in splits cut at the record mark ``WARC/1.``, which versions 1.0 and 1.1 share. A page may hold that
mark itself. Each piece is therefore only a candidate: its header says where the next record
starts, and a candidate is a record only if that chain leads to it from the start of its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.llm.shared import read_table, staged, staging_path, with_maybe

MARK, BREAK, END = "WARC/1.", "\r\n", "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REVISIT_BYTES = 100  #: equal payloads below this size are stored again


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add ``payload`` (the html; null: empty), its ``digest`` and ``refers_to``.

    ``refers_to`` is the smallest page_id with an equal payload, where that is another page and
    the payload has at least ``REVISIT_BYTES`` bytes; else null. Pages without an id never refer.
    """
    pages = pages.withColumn("payload", F.coalesce(F.col("html").cast("string"), F.lit("")))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    keys = pages.where((F.octet_length("payload") >= REVISIT_BYTES) & F.col("page_id").isNotNull()).select("page_id", "digest")
    first = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    first = first.where("refers_to < last").drop("last")
    again = staged(keys.join(first, "digest").where("page_id > refers_to").distinct(), "revisits")
    pages = with_maybe(pages, again, "page_id", "digest")
    settled = pages.where("_maybe is null").withColumn("refers_to", F.lit(None).cast(again.schema["refers_to"].dataType))
    return settled.unionByName(pages.where("_maybe").join(again, ["page_id", "digest"], "left")).drop("_maybe")


def write_archive(pages: DataFrame, path: str) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to WARC files at ``path``."""
    pages = with_revisits(pages)
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, "").otherwise(F.col("payload"))

    def field(name: str, value) -> Column:
        return F.coalesce(F.concat(F.lit(name + ": "), value.cast("string"), F.lit(BREAK)), F.lit(""))

    header = F.concat(
        F.lit(f"{MARK}1{BREAK}"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), "page_id", F.lit(">"))),
        field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Profile", F.when(revisit, PROFILE)), field("WARC-Target-URI", F.translate("url", BREAK, "  ")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), "refers_to", F.lit(">"))),
        field("Payload-Length", F.octet_length("payload")), field("Content-Length", F.octet_length(body)), F.lit(BREAK))
    pages.select(F.concat(header, body).alias("value")).write.option("lineSep", END).text(path)


def _pieces(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """What stands between two record marks, with its place in its file."""
    return spark.read.option("lineSep", MARK).text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("nth"), "value")


def _placed(pieces: DataFrame, size: Column) -> DataFrame:
    """Add ``at``, the byte at which a piece's record mark starts; what precedes the first has none."""
    before = Window.partitionBy("file").orderBy("block", "nth").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.withColumn("at", F.sum(size + len(MARK)).over(before) - len(MARK)).where("at >= 0")


def reachable(candidates: DataFrame) -> DataFrame:
    """Candidates (file, at, next) that the chain of successors reaches from the start of a file.

    Neighbours that point at each other form a run, so that only the links between runs are
    left to follow. Pointer jumping doubles their reach in every round: a file whose pages hold
    ``n`` false marks takes about ``log2(n)`` rounds, one without any takes none.
    """
    order = Window.partitionBy("file").orderBy("at")
    broken = F.coalesce((F.lag("next").over(order) != F.col("at")).cast("long"), F.col("at").cast("boolean").cast("long"))
    runs = staged(candidates.withColumn("broken", broken).withColumn("run", F.sum("broken").over(order)).drop("broken"),
                  "records")
    last_run = runs.agg(F.max("run")).first()[0] or 0
    reached = runs.where("at = 0").select("file", "run", F.col("at").alias("entry"))
    if last_run:
        ends = runs.groupBy("file", "run").agg(F.max_by("next", "at").alias("at"))
        jumps = ends.join(runs.select("file", "at", F.col("run").alias("to")), ["file", "at"])
        jumps = staged(jumps.select("file", "run", "to", F.col("at").alias("entry")), "jumps")
        for _ in range(int(last_run).bit_length()):
            further = reached.select("file", "run").join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"), "entry")
            reached = staged(reached.unionByName(further).distinct(), "reached")
            second = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("next_to"), F.col("entry").alias("next_entry"))
            jumps = staged(jumps.join(second, ["file", "to"]).select(
                "file", "run", F.col("next_to").alias("to"), F.col("next_entry").alias("entry")), "jumps")
    return runs.join(reached, ["file", "run"]).where("at >= entry").drop("run", "entry")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: page_id, record_type, refers_to, url, payload_bytes and payload_digest.

    Sizes and digests of responses are those of the payloads read; revisits, which are stored
    without one, carry those of the payload that they stand for.
    """
    head = F.substring_index("value", END, 1)
    header = F.concat(F.lit(BREAK), head, F.lit(BREAK))

    def field(name: str) -> Column:
        return F.nullif(F.regexp_extract(header, rf"\r\n{name}: ([^\r\n]*)\r\n", 1), F.lit(""))

    start = F.octet_length(head) + len(END)
    body = F.substring("value", F.length(head) + len(END) + 1, F.length("value") - F.length(head) - 2 * len(END))
    pieces = _pieces(spark, path).select(
        "file", "block", "nth", F.octet_length("value").alias("size"), start.alias("start"),
        field("Content-Length").try_cast("long").alias("length"), field("WARC-Type").alias("record_type"),
        F.regexp_extract(header, r"\r\nWARC-Record-ID: <urn:page:(-?\d+)>", 1).try_cast("long").alias("page_id"),
        F.regexp_extract(header, r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>", 1).try_cast("long").alias("refers_to"),
        field("WARC-Target-URI").alias("url"), field("Payload-Length").try_cast("long").alias("full_length"),
        F.regexp_extract(header, r"\r\nWARC-Payload-Digest: sha256:([0-9a-f]+)", 1).alias("full_digest"),
        F.sha2(body, 256).alias("digest"))
    following = F.col("at") + len(MARK) + F.col("start") + F.col("length") + len(END)
    records = reachable(_placed(pieces, F.col("size")).withColumn("next", following).drop("block", "nth"))
    records = records.withColumn("cut", F.col("size") < F.col("start") + F.col("length") + len(END))
    cut = records.where("cut").select("file", "at", "next", "start", "length")
    files = [r["file"] for r in cut.select("file").distinct().collect()]
    if files:
        records = records.join(_rejoined(spark, files, cut), ["file", "at"], "left").withColumn(
            "digest", F.coalesce("whole_digest", "digest"))
    revisit = F.col("record_type") == "revisit"
    return records.select(
        "page_id", F.when(revisit, F.col("full_length")).otherwise(F.col("length")).alias("payload_bytes"),
        F.when(revisit, F.col("full_digest")).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type", "refers_to", "url")


def _rejoined(spark: SparkSession, files: list[str], cut: DataFrame) -> DataFrame:
    """Digests of the payloads that hold record marks themselves, put together from their pieces."""
    pieces = _placed(_pieces(spark, files), F.octet_length("value")).select("file", F.col("at").alias("piece"), "value")
    # Records don't overlap, so a piece can only belong to the last cut record that starts before it or with it.
    upto = Window.partitionBy("file").orderBy("piece")
    starts = cut.select("file", F.col("at").alias("piece"), F.struct("at", "next").alias("record"))
    parts = pieces.join(starts, ["file", "piece"], "left").withColumn("record", F.last("record", ignorenulls=True).over(upto))
    parts = parts.select("file", "piece", "value", "record.*").where("piece < next")
    whole = parts.groupBy("file", "at").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("piece", "value"))), lambda p: p["value"]), MARK).alias("value"))
    payload = F.expr(f"substring(value, instr(value, '\\r\\n\\r\\n') + {len(END)})")
    return whole.select("file", "at", F.sha2(F.left(payload, F.length(payload) - len(END)), 256).alias("whole_digest"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read the archives back."""
    path = staging_path(spark, "archive")
    write_archive(read_table(spark, folder, "pages").select("page_id", "url", "html"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

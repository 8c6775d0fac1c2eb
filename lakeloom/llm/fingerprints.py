"""Document fingerprints: the smallest hashes of a text's word shingles.

The ``SIZE`` smallest distinct hashes of all runs of five words stand for the whole text. Two
such sketches tell how alike two texts are and how much of one is in the other, a single one
how many different shingles its text has, and the sketches of a text's parts give that of the
whole. Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.llm.shared import read_table

SHINGLE, SIZE = 5, 128
SPACE = " \t\n\x0b\f\r"
HASHES = float(1 << 63)  #: hashes are uniform from 0 to this


def with_sketch(df: DataFrame, text: str, sketch: str) -> DataFrame:
    """Add ``sketch``, the ascending smallest shingle hashes of ``text``.

    Words stand between white space. A text of fewer than five words is one shingle; a null text
    or one without words has an empty sketch. An existing column of that name is replaced.
    """
    words, hashes = f"_{sketch}_words", f"_{sketch}_hashes"
    df = df.withColumn(words, F.transform(F.split(F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(SPACE)), r"\s+"), lambda w: F.xxhash64(w)))
    last = F.greatest(F.size(words) - SHINGLE, F.lit(0))

    def shingle(at: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(*(F.get(words, at + i) for i in range(SHINGLE))), 1)

    df = df.withColumn(hashes, F.sort_array(F.transform(F.sequence(F.lit(0), last), shingle)))
    blank = F.coalesce(~F.col(text).rlike(r"\S"), F.lit(True))
    smallest = F.slice(F.array_distinct(hashes), 1, SIZE)
    return df.withColumn(sketch, F.when(blank, F.array().cast("array<bigint>")).otherwise(smallest)).drop(words, hashes)


def union(left: Column, right: Column) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, SIZE)


def merge_sketches(df: DataFrame, by: str, sketch: str) -> DataFrame:
    """One sketch for all rows with the same ``by``, say the parts of a document."""
    hashes = df.select(by, F.explode(sketch).alias("h")).distinct()
    nth = F.row_number().over(Window.partitionBy(by).orderBy("h"))
    kept = hashes.withColumn("nth", nth).where(F.col("nth") <= SIZE)
    return kept.groupBy(by).agg(F.sort_array(F.collect_list("h")).alias(sketch))


def resemblance(left: str, right: str) -> Column:
    """Estimated share of shingles that two texts have in common, of all they have; 1 if both have none."""
    both = union(F.col(left), F.col(right))
    shared = F.size(F.array_intersect(both, F.array_intersect(left, right)))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def distinct_shingles(sketch: Column | str) -> Column:
    """Estimated number of different shingles; exact below ``SIZE``."""
    sketch = F.col(sketch) if isinstance(sketch, str) else sketch
    return F.when(F.size(sketch) < SIZE, F.size(sketch).cast("double")).otherwise(
        (SIZE - 1) * HASHES / F.element_at(sketch, -1))


def containment(part: str, whole: str) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has too; 1 if ``part`` has none."""
    shared = resemblance(part, whole) * distinct_shingles(union(F.col(part), F.col(whole)))
    return F.when(F.size(part) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(part)))


def as_text(sketch: str) -> Column:
    return F.array_join(F.transform(sketch, lambda h: F.hex(h)), "-")


def range_starts(ids: DataFrame) -> list[int]:
    """The first id of each of a few ranges of similar size per shuffle partition."""
    ranges = 4 * int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = ids.where("doc_id is not null").repartitionByRange(ranges, "doc_id")
    starts = ids.groupBy(F.spark_partition_id()).agg(F.min("doc_id").alias("start"))
    return sorted(row["start"] for row in starts.collect())


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` for each of ``columns``: its value for the next greater doc_id, and for
    the greatest doc_id that of the smallest.

    Rows are dealt out by ranges of ids. The first row of each range also goes to the end of the
    range before, so every row finds its successor in its own range. Rows without an id come
    first; rows with one id follow each other in no set order.
    """
    starts = range_starts(docs.select("doc_id"))
    if not starts:
        return docs.select("*", *(F.col(c).alias(f"next_{c}") for c in columns))
    bounds = F.split(F.lit(",".join(map(str, starts))), ",").cast("array<bigint>")
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(starts).bit_length()))))
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(bounds, at + step - 1) <= F.col("doc_id"), at + step).otherwise(at))  # binary search
    docs = docs.withColumn("_range", F.greatest(found - 1, F.lit(0)))
    own = F.struct(F.col("_range").alias("range"), F.lit(0).alias("late"))
    before = F.struct(F.pmod(F.col("_range") - 1, F.lit(len(starts))).alias("range"), F.lit(1).alias("late"))
    first = F.coalesce(F.get(bounds, F.col("_range")) == F.col("doc_id"), F.lit(False))
    dealt = docs.withColumn("_place", F.explode(F.when(first, F.array(own, before)).otherwise(F.array(own))))
    order = Window.partitionBy("_place.range").orderBy("_place.late", "doc_id")
    dealt = dealt.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
    return dealt.where("_place.late = 0").drop("_range", "_place")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, and again after its last quarter gave way to the start of the
    next document, to see how the likeness follows an edit."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(with_sketch(docs, "text", "sketch"), ["text", "sketch"])
    rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    rows = rows.withColumn("edited", F.expr(
        "concat(left(text, int(n_chars - n_chars div 4)), left(next_text, int(n_chars div 4)))")).drop("text", "next_text")
    rows = with_sketch(rows, "edited", "edited_sketch")
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text("sketch").alias("fingerprint"),
        as_text("edited_sketch").alias("edited_fingerprint"), resemblance("sketch", "edited_sketch").alias("near_edited"),
        resemblance("sketch", "next_sketch").alias("near_next"), distinct_shingles("sketch").alias("n_shingles"))

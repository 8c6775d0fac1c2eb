"""Tokenised documents in ORC files that can be read in parallel stripes and pruned by id.

Ids are stored as integer arrays, which ORC run-length encodes; row indexes and a Bloom filter
on the document id let a reader skip stripes and row groups when it looks for a few documents.
"""

from __future__ import annotations

import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.llm.shared import read_table, staging_path, tokenizer_file, worker_state
from lakeloom.llm.word_bpe import byte_letters

END_ID = 0
#: Words a worker remembers before it starts afresh, and the longest word it remembers.
CACHED_WORDS, CACHED_LENGTH = 1_000_000, 48

ORC_OPTIONS = {
    "orc.create.index": "true",
    "orc.row.index.stride": "10000",
    "orc.stripe.size": str(64 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "compression": "zstd",
    "maxRecordsPerFile": "0",
}

_SPACE_BEFORE_SPACE = re.compile(r" (?:\s|\Z)")
_WORD_START = re.compile(r" (?=\S)")


class ByteLevelEncoder(dict):
    """Encodes texts with a byte-level tokenizer, asking it for each distinct word once.

    A byte-level tokenizer starts a new piece at every space that a visible character follows,
    so a text's ids are those of its space-led words, one after the other. The mapping holds
    the packed ids of the words seen so far.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = str.maketrans(dict(enumerate(byte_letters())))
        self.ends = {mark: self._whole(mark) for mark in ".,"}

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():  # one piece: no splitting, only the merges
            letters = f" {word}".encode().decode("latin-1").translate(self.letters)
            ids = array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
        elif word[-1:] in self.ends and word[:-1].isalpha():
            ids = self[word[:-1]] + self.ends[word[-1]]
        else:
            ids = self._whole(" " + word)
        if len(word) <= CACHED_LENGTH:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as unsigned 32-bit integers."""
        if len(self) > CACHED_WORDS:
            self.clear()
        words = _WORD_START.split(text) if _SPACE_BEFORE_SPACE.search(text) else text.split(" ")
        return self._whole(words[0]) + b"".join(map(self.__getitem__, words[1:]))


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Tokenise ``docs`` (doc_id, text) into ORC files at ``path``, in ascending doc_id order.

    Every document's ids end with ``end_id``; a null or empty text is that id alone. Rows with
    equal ids are all kept, ordered by text; null ids come first; other columns are not stored.
    Each row also holds ``first``, the position of its first id in its file. Texts are put in
    order before they are tokenised, so the sampling that finds the ranges reads ids only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches):
        encoder = worker_state("byte-level", lambda: ByteLevelEncoder(shared.value))
        first = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [encoder.encode(text or "") + end for text in part.column("text").to_pylist()]
                counts = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                ends = np.cumsum(counts)
                values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(first + ends - counts), pa.array(counts),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), values),
                ], names=["doc_id", "first", "n_tokens", "ids"])
                first += int(ends[-1])

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, "doc_id long, first long, n_tokens long, ids array<int>")
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with ``start``, the number of ids of all documents before each.

    Filters on doc_id prune stripes and row groups. The starts come from one total per file,
    read without the ids; that table, a row per file, goes to every task.
    """
    schema = "doc_id long, first long, n_tokens long, ids array<int>"
    rows = spark.read.schema(schema).orc(path).withColumn(
        "file", F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int"))
    totals = rows.groupBy("file").agg(F.max(F.col("first") + F.col("n_tokens")).alias("total"))
    before = totals.select("file", (F.sum("total").over(Window.orderBy("file")) - F.col("total")).alias("before"))
    return rows.join(F.broadcast(before), "file").select("doc_id", (F.col("before") + F.col("first")).alias("start"),
                                            "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32`` and count them anew, from the ids themselves."""

    def check(batches):
        for batch in batches:
            ids = batch.column("ids")
            data = np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), dtype="<u4")
            at = ids.offsets.to_numpy()
            sums = [zlib.crc32(data[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(at).astype(np.int64)),
                 pa.array(sums, type=pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "ids").mapInArrow(
        check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenise all documents into ORC files, read them back and sum up what they hold."""
    path = staging_path(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return with_checksums(read_token_files(spark, path))

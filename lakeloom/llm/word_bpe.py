"""Byte-pair encoding of whole words, and its decoding.

A word is held as a short array of parts with the merge rank of each adjacent pair. The lowest
rank is found by scanning the array, its boundary is deleted, and the two neighbouring ranks are
looked up anew. For the short words of text this beats a priority queue; longer runs use one.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.shared import read_table, tokenizer_file, worker_state

#: Parts up to which a word's ranks are scanned; words a worker remembers, and their length.
SCANNED_PARTS, CACHED_WORDS, CACHED_LENGTH = 200, 150_000, 48
NO_RANK = 1 << 60

#: White space as the tokenizer's normaliser takes it; str.split also splits at U+001C-U+001F.
_SPACES = re.compile("[\t-\r \x85\xa0  -     　]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class WordBpe(dict):
    """Encodes and decodes with a lower-casing tokenizer file whose words carry an end mark.

    The mapping holds the packed ids of the words seen so far.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        spec = json.loads(tokenizer_json)
        self.vocab = spec["model"]["vocab"]
        self.suffix = spec["model"]["end_of_word_suffix"] or ""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.merges = {(self.vocab[a], self.vocab[b]): (rank, self.vocab[a + b]) for rank, (a, b) in enumerate(merges)}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.letters = byte_letters()
        size = max([*self.vocab.values(), *self.special.values()]) + 1
        self.tokens = [""] * size
        for token, i in [*self.vocab.items(), *self.special.items()]:
            self.tokens[i] = token

    def merge(self, parts: list[int]) -> list[int]:
        """Merge the parts of one word until no adjacent pair has a rank."""
        if len(parts) > SCANNED_PARTS:
            return self.merge_long(parts)
        look_up, none = self.merges.get, (NO_RANK, 0)
        ranks = [look_up(pair, none)[0] for pair in zip(parts, parts[1:], strict=False)]
        while ranks and (lowest := min(ranks)) < NO_RANK:
            at = ranks.index(lowest)
            parts[at] = look_up((parts[at], parts[at + 1]))[1]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = look_up((parts[at - 1], parts[at]), none)[0]
            if at < len(ranks):
                ranks[at] = look_up((parts[at], parts[at + 1]), none)[0]
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order, by a queue over linked parts."""
        n, look_up = len(parts), self.merges.get
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        queue: list[tuple[int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] >= 0 and (found := look_up((parts[at], parts[after[at]]))):
                heapq.heappush(queue, (found[0], at, parts[at], parts[after[at]]))

        for at in range(n):
            offer(at)
        while queue:
            _, at, left, right = heapq.heappop(queue)
            gone = after[at]
            if parts[at] != left or gone < 0 or parts[gone] != right:
                continue
            parts[at], parts[gone], after[at] = look_up((left, right))[1], -1, after[gone]
            if after[gone] >= 0:
                before[after[gone]] = at
            after[gone] = -1
            offer(before[at])
            offer(at)
        return [p for p in parts if p >= 0]

    def encode_word(self, word: str) -> list[int]:
        """The ids of a normalised text without white space."""
        out: list[int] = []
        for piece in self.pieces.findall(word):
            letters = [self.letters[b] for b in piece.encode("utf-8")]
            letters[-1] += self.suffix
            out += self.merge([self.vocab[x] for x in letters])
        return out

    def _encode_plain(self, text: str) -> bytes:
        if not unicodedata.is_normalized("NFC", text):
            text = unicodedata.normalize("NFC", text)
        text = text.replace("Σ", "σ").lower()  # a capital sigma has one small form here, also at a word's end
        words = [w for w in _SPACES.split(text) if w] if _SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, words))

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.encode_word(word)).tobytes()
        if len(word) <= CACHED_LENGTH:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if len(self) > CACHED_WORDS:
            self.clear()
        if not self.specials or "<|" not in text:
            return self._encode_plain(text)
        return b"".join(array("I", [self.special[x]]).tobytes() if x in self.special
                        else self._encode_plain(x) for x in self.specials.split(text))

    def decode(self, ids: bytes) -> str:
        """The tokens of packed ids, separated by blanks, end marks and special tokens included."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def _map_column(df: DataFrame, source: str, target: str, kind: str, tokenizer_json: str, convert) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches):
        model = worker_state("word-bpe", lambda: WordBpe(shared.value))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                made = pa.array([convert(model, x) for x in part.column(source).to_pylist()],
                                type=pa.string() if kind == "string" else pa.binary())
                columns = [c for c in part.schema.names if c != target]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), made], names=[*columns, target])

    kept = [f for f in df.schema.fields if f.name != target]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), f"`{target}` {kind}"])
    return df.mapInArrow(run, schema)


def encode_words(df: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add ``ids``: the token ids of ``text``, packed as little-endian unsigned 32-bit integers.

    A null text counts as empty and has no ids. An existing column of that name is replaced.
    """
    return _map_column(df, text, ids, "binary", tokenizer_json, lambda model, x: model.encode(x or ""))


def decode_words(df: DataFrame, tokenizer_json: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add ``text``: the tokens behind the packed ``ids``; null ids give an empty text."""
    return _map_column(df, ids, text, "string", tokenizer_json, lambda model, x: model.decode(x or b""))


def token_count(ids: str = "token_ids"):
    return (F.octet_length(ids) / 4).cast("long")


def document_word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again and give the digests of both."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ids = encode_words(docs, tokenizer).select("doc_id", "token_ids")
    return decode_words(ids, tokenizer).select(
        "doc_id", token_count().alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))

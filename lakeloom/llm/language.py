"""Language identification with string kernels.

Two texts are as alike as the letter sequences that occur in both: the kernel counts the shared
sequences of one to three letters, however often they occur, relative to the numbers that each
text has. Kernel ridge regression is fitted one language against the rest in the space that a
few landmark texts span (Nyström's approximation), so a text is scored by two matrix products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.llm.shared import beside_other_columns, read_table, worker_state

UNDETERMINED = "und"
SIZES = (1, 2, 3)  #: lengths of the letter sequences
SLOTS = 1 << 14  #: presence bits per text; sequences are hashed to them
SAMPLE_PER_LANGUAGE = 600  #: labelled texts, about, that the regression learns from
LANDMARKS_PER_LANGUAGE = 40
RIDGE = 1e-2
SHARPNESS = 8.0  #: turns regression outputs into shares
BATCH = 64


def letter_table() -> np.ndarray:
    """Per character of the basic plane: itself if it is a letter, else a blank."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(1 << 16)], dtype=np.uint32)


def presence(texts: list[str], letters: np.ndarray) -> np.ndarray:
    """A row per text of 0 and 1: which hashed letter sequences occur in it."""
    found = np.zeros((len(texts), SLOTS), dtype=np.float32)
    for row, text in zip(found, texts, strict=True):
        codes = letters[np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32) & 0xFFFF]
        mixed = np.zeros(len(codes), dtype=np.uint32)
        for size in range(1, max(SIZES) + 1):
            mixed = mixed[: len(codes) - size + 1] * np.uint32(0x9E3779B1) + codes[size - 1:]
            if size in SIZES and len(mixed):
                row[(mixed * np.uint32(0x85EBCA6B)) >> np.uint32(32 - 14)] = 1
    return found


def kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Shared sequences of each pair of rows, relative to the geometric mean of their numbers."""
    sizes = np.sqrt(np.outer(left.sum(axis=1), right.sum(axis=1)))
    return left @ right.T / np.maximum(sizes, 1)


def fit(found: np.ndarray, languages: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, landmark rows, and the landmarks' weights for each language."""
    names = sorted(set(languages))
    chosen = np.concatenate([np.flatnonzero(languages == x)[:LANDMARKS_PER_LANGUAGE] for x in names])
    landmarks = found[chosen]
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(float))
    spread = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    x = kernel(found, landmarks) @ spread
    weight = np.array([1 / np.sqrt((languages == name).sum()) for name in languages])[:, None]  # rare languages count too
    target = (languages[:, None] == np.array(names)[None, :]).astype(float)
    solved = np.linalg.solve((x * weight).T @ x + RIDGE * np.eye(x.shape[1]), (x * weight).T @ target)
    return names, landmarks, (spread @ solved).astype(np.float32)


def learn_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE):
    """Fit on about ``per_language`` rows of each language of ``labelled`` (text, lang).

    The rows are chosen by the hash of their text, so a rerun learns the same. Only their
    presence bits come to the driver, two kilobytes each. Null texts and languages are left out.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("rows"))
    span = 1 << 20
    chosen = labelled.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(span)) < F.lit(per_language * span) / F.col("rows")).select("lang", "text")

    def bits(batches):
        letters = letter_table()
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                rows = np.packbits(presence(part.column("text").to_pylist(), letters).astype(bool), axis=1)
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([r.tobytes() for r in rows])],
                                                 names=["lang", "bits"])

    sample = chosen.mapInArrow(bits, "lang string, bits binary").toPandas().sort_values(["lang", "bits"])
    if sample.empty:
        return [], np.zeros((0, SLOTS), np.float32), np.zeros((0, 0), np.float32)
    found = np.unpackbits(np.frombuffer(b"".join(sample["bits"]), dtype=np.uint8)).reshape(len(sample), SLOTS)
    mixed = np.random.default_rng(0).permutation(len(sample))
    return fit(found[mixed].astype(np.float32), sample["lang"].to_numpy()[mixed])


def predict_language(docs: DataFrame, model, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to ``docs``; all other columns stay.

    A text that is null or has no letter is undetermined (``und``) with score 0, and so is every
    text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        letters = worker_state("letters", letter_table)
        names, landmarks, weights = shared.value
        sizes = np.sqrt(landmarks.sum(axis=1))
        columns = np.ascontiguousarray((landmarks / np.maximum(sizes, 1)[:, None]).T)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                texts = [t or "" for t in part.column(text).to_pylist()]
                told = [bool(names) and any(map(str.isalpha, t)) for t in texts]
                best, shares = np.zeros(len(texts), int), np.zeros((len(texts), max(len(names), 1)))
                if any(told):
                    found = presence(texts, letters)
                    alike = found @ columns / np.sqrt(np.maximum(found.sum(axis=1), 1))[:, None]
                    outputs = np.exp(SHARPNESS * np.clip(alike @ weights, -2, 2))
                    shares = outputs / outputs.sum(axis=1, keepdims=True)
                    best = shares.argmax(axis=1)
                rest = [c for c in part.schema.names if c not in ("lang_pred", "lang_score")]
                yield pa.RecordBatch.from_arrays([
                    *(part.column(c) for c in rest),
                    pa.array([names[b] if ok else UNDETERMINED for b, ok in zip(best, told, strict=True)]),
                    pa.array([float(s[b]) if ok else 0.0 for s, b, ok in zip(shares, best, told, strict=True)]),
                ], names=[*rest, "lang_pred", "lang_score"])

    kept = [f for f in docs.schema.fields if f.name not in ("lang_pred", "lang_score")]
    return docs.mapInArrow(run, T.StructType(kept).add("lang_pred", "string").add("lang_score", "double"))


def with_language(docs: DataFrame, model) -> DataFrame:
    """``docs`` whose language can be told, with the predicted one as ``lang``; all other columns stay."""

    def told(rows: DataFrame) -> DataFrame:
        found = predict_language(rows, model)
        return found.where(F.col("lang_pred") != UNDETERMINED).withColumn("lang", F.col("lang_pred"))

    return beside_other_columns(docs, told, "text", "lang")


def held_out():
    """True for the third of the ids, by checksum, that no language model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", held_out().alias("held_out"))
    model = learn_languages(docs.where("not held_out").select("text", "lang"))
    found = predict_language(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))

"""Turns the documents of a folder into token ids for training, in five stages.

Each stage takes (spark, docs, folder) and returns what the next one works on. All but the last
keep the columns of ``documents``. ``run`` writes every stage to the session's shared checkpoint
folder, so that a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm import decontamination, language, near_duplicates, secrets, word_bpe
from lakeloom.llm.shared import read_table, staged, tokenizer_file


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told: those without text or without a letter.

    The others get the predicted language, which replaces missing and wrong ones.
    """
    labelled = read_table(spark, folder, "documents").select("text", "lang")
    return language.with_language(docs, language.learn_languages(labelled))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.keep_first(docs, shingle=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials that belong to few owners; every document stays."""
    return secrets.redact_secrets(docs).withColumns({"n_chars": F.length("text").cast("long")})


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts that are left; ``token_ids`` holds packed 32-bit ids."""
    ids = word_bpe.encode_words(docs.select("doc_id", "lang", "source", "text"), tokenizer_file("word_bpe_49k.json"))
    return ids.select("doc_id", "lang", "source", word_bpe.token_count().alias("n_tokens"), "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, folder), "corpus")
    return docs

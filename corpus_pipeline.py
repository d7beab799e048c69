"""Turns raw documents into packed training sequences.

Each stage takes what the one before has kept, and is stored before the next begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellplex.llm.contamination import find_contamination, is_contaminated
from wellplex.llm.languages import fit_languages, predict_language
from wellplex.llm.packing import pack_sequences, token_pieces
from wellplex.llm.repeats import remove_repeats
from wellplex.llm.similarity import drop_near_copies
from wellplex.llm.store import stored


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts that are null or have no letter, and names the language of documents that have none.

    A lang that is set stays, whatever the text looks like. Where no document has one to learn from, all stay null.
    """
    model = fit_languages(docs)
    written = docs.filter(F.col("text").rlike(r"\p{L}"))
    if not model.languages:
        return written
    # The filter doesn't ask for the prediction, as Spark would then send all texts to Python twice.
    return written.withColumn("lang", F.coalesce("lang", predict_language(model, F.col("text"))["lang_pred"]))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies: five-word shingles, a similarity of 0.8 or more."""
    return drop_near_copies(docs, words=5, percent=80)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes out passages of 100 bytes or more that came earlier. A character that a cut divides goes with the passage."""
    cut = remove_repeats(docs, whole_characters=True)
    return cut.withColumn("text", F.col("clean").cast("string")).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which a twentieth or more is in the benchmark."""
    found = find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.filter(~is_contaminated(F.col("benchmark_match"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lays documents out in sequences of 2048 tokens."""
    return pack_sequences(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("language", identify_language),
    ("near copies", drop_copies),
    ("repeated passages", drop_repeated_passages),
    ("benchmark", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in this folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)

"""The corpus pipeline: from raw documents to the token ids of a clean, deduplicated and mixed corpus.

Each stage's result is written as Parquet in the shared folder and reread as the next one's documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsus.llm import language, mixing, near_duplicates, pieces, secrets
from lapsus.sources.tables import new_work_dir

#: Least share of a document's words in its main language.
MIN_LANGUAGE_SHARE = 0.3


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those without a main language."""
    return language.keep_identified(docs, language.fit(docs), MIN_LANGUAGE_SHARE)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    return near_duplicates.keep_one(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret by its kind in angle brackets, and count the characters anew."""
    clean = secrets.redact_secrets(docs, secrets.train(*secrets.labelled_findings(docs)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out each source's documents to its target share."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return pieces.encode(docs, pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("identify_language", identify_language),
    ("remove_near_duplicates", remove_near_duplicates),
    ("redact_secrets", redact_secrets),
    ("mix_sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of `data_dir`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus_pipeline/{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

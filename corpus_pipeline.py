"""Prepares documents for training a language model, one stage after the other.

Run it with :func:`run`, or take single stages from ``STAGES``.  Every stage gets the
documents that the one before has kept, written as Parquet, so a failed run loses one
stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import byte_bpe, decontamination, language_id, near_duplicates, personal_data
from tarmac.session import work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter to tell a language by; fill in missing languages.

    Where no document has a language to learn from, they stay null.
    """
    model = language_id.train(docs)
    found = language_id.identify(docs, model, language="__lang", score="__score")
    known = F.col("__lang") != language_id.UNDETERMINED
    return (found.where(known | F.col("__score").isNull())
            .withColumn("lang", F.coalesce("lang", F.when(known, F.col("__lang"))))
            .select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.without_contaminated(docs, benchmark)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    found = personal_data.find_personal_data(docs, personal_data.train(docs), spans="__spans")
    return (personal_data.redact(found, spans="__spans")
            .withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids and their number."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"],
                                             "byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode_texts(docs, ranks).withColumn("n_tokens", byte_bpe.token_count())


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs

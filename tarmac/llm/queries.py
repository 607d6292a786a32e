"""The corpus operators applied to whole tables of a dataset folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    byte_bpe,
    byte_repeats,
    decontamination,
    kneser_ney,
    language_id,
    line_runs,
    near_duplicates,
    personal_data,
    phrase_repeats,
    quality_rules,
    warc,
)
from tarmac.session import work_dir


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, from a model of the other three quarters."""
    docs = documents(spark, sf_dir)
    test = language_id.held_out()
    model = language_id.train(docs.where(F.col("doc_id").isNotNull() & ~test))
    return (language_id.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", test.alias("held_out"), "lang_pred",
                    F.coalesce("score", F.lit(0.0)).alias("score")))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of every document's token ids and of their decoding."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"],
                                             "byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode_texts(documents(spark, sf_dir).select("doc_id", "text"), ranks)
    decoded = byte_bpe.decode_ids(encoded.select("doc_id", "token_ids"), ranks)
    return decoded.select("doc_id", byte_bpe.token_count().alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition, line and symbol figures of every document and whether it is kept."""
    return quality_rules.judge(documents(spark, sf_dir).select("doc_id", "text")).drop("text")


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as read back from the archives it has been written to."""
    folder = work_dir(spark, "page-archive")
    directory = warc.write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return warc.read_archives(directory, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_without_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occur earlier."""
    return (byte_repeats.remove_repeated_bytes(documents(spark, sf_dir))
            .select("doc_id", "n_bytes", "n_removed", "n_spans",
                    F.sha2("kept", 256).alias("kept_sha256")))


def documents_without_repeated_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without 20-word phrases that occur earlier."""
    return (phrase_repeats.remove_repeated_phrases(documents(spark, sf_dir))
            .select("doc_id", "n_words", "n_removed",
                    F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near copies, on four-word shingles at 85 % similarity."""
    return near_duplicates.near_duplicate_groups(
        documents(spark, sf_dir), near_duplicates.Similarity(words=4, percent=85))


def document_perplexity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's perplexity under a model of those labelled as good and not as
    toxic, and whether it stays within its language's usual range."""
    good = spark.read.parquet(f"{sf_dir}/labels.parquet").where(
        "quality = 1 and coalesce(toxic, 0) != 1")
    return kneser_ney.judge(documents(spark, sf_dir), good)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, also with a few words replaced."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return (decontamination.contaminated(documents(spark, sf_dir), benchmark)
            .select("doc_id", "item_id", "equal_words"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and places of the personal data in every document."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train(docs))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("pii_spans", lambda s: s["kind"] == kind)).cast("bigint")

    base = F.filter("pii_spans", lambda s: s["kind"].isin(personal_data.BASE_KINDS))
    return found.select("doc_id", *[of(k).alias(f"n_{k}") for k in personal_data.BASE_KINDS],
                        F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("pii_spans")).alias("spans"))


def documents_without_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without lines that at least three documents hold."""
    return (line_runs.without_shared_lines(documents(spark, sf_dir))
            .select("doc_id", "n_lines", "n_dropped",
                    F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")))


def run_figures(collapsed: DataFrame) -> DataFrame:
    """Every document's number of runs, the one with the most periods, and digests of all
    runs and of the text that is left."""
    def more(best: Column, run: Column) -> Column:
        # length / period, compared without rounding; of equals the first stays.
        return best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])

    best = F.aggregate("runs", F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"),
                       lambda a, b: F.when(more(a, b), b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("collapsed_sha256"))

"""Streaming jobs over sentences as they arrive: the token table and the
running document frequencies behind the IDF weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.functions.text import term_bucket, tokenize
from featurekit.operators.text import DOCS_KEY
from featurekit.storage import run_folder
from featurekit.streaming.runner import latest, log_writer, run_available, table_stream

TOKENS_SCHEMA = "sentence_id bigint, tokens array<string>, n_tokens int"


def run_tokenize(stream: DataFrame, root: str) -> None:
    """Append each sentence_id's tokens once to ``root/tokens`` (a file sink,
    exactly once across restarts through its checkpoint)."""
    out = (
        stream.select("sentence_id", "sentence")
        .dropDuplicates(["sentence_id"])
        .select("sentence_id", tokenize("sentence").alias("tokens"))
        .select("sentence_id", "tokens", F.when(F.col("tokens").isNotNull(), F.size("tokens")).cast("int").alias("n_tokens"))
    )
    run_available(out.writeStream.format("parquet").option("path", f"{root}/tokens").outputMode("append"),
                  f"{root}/checkpoint")


def tokens_result(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(TOKENS_SCHEMA).parquet(f"{root}/tokens")


def run_idf_counts(stream: DataFrame, root: str, num_buckets: int = 20) -> None:
    """Keep, per bucket, the number of distinct documents using it, and the
    number of documents (under ``DOCS_KEY``)."""
    docs = stream.select("sentence_id", "sentence").dropDuplicates(["sentence_id"])
    used = F.array_distinct(F.transform(tokenize("sentence"), lambda t: term_bucket(t, num_buckets)))
    keys = F.concat(F.array(F.lit(DOCS_KEY)), F.coalesce(used, F.array().cast("array<int>")))
    counts = docs.select(F.explode(keys).alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    run_available(counts.writeStream.outputMode("update").foreachBatch(log_writer(f"{root}/updates")),
                  f"{root}/checkpoint")


def idf_result(spark: SparkSession, root: str, num_buckets: int = 20) -> DataFrame:
    counts = latest(spark, f"{root}/updates", "bucket int, n bigint", ["bucket"])
    m = counts.where(F.col("bucket") == DOCS_KEY).select(F.col("n").alias("m"))
    grid = spark.range(num_buckets).select(F.col("id").cast("int").alias("bucket"))
    # Both small sides are bounded by the bucket count.
    return (
        grid.join(F.broadcast(counts), "bucket", "left")
        .crossJoin(F.broadcast(m))
        .select(
            "bucket",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("doc_freq"),
            F.log((F.col("m") + 1) / (F.coalesce("n", F.lit(0)) + 1)).alias("idf"),
        )
    )


def stream_tokenize_sentences(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream_tokenize_sentences")
    run_tokenize(table_stream(spark, folder, "sentences"), root)
    return tokens_result(spark, root)


def stream_idf_update(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream_idf_update")
    run_idf_counts(table_stream(spark, folder, "sentences"), root)
    return idf_result(spark, root)

"""Runnable jobs over a folder of tables: each takes ``(spark, root)`` and
returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in each document."""
    from clickpulse.llm.licenses import scan_licenses

    return scan_licenses(documents(spark, root))


def exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of each document, and which row of it stays."""
    from clickpulse.llm.exact_dedup import exact_copies

    return exact_copies(documents(spark, root))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The corpus with its sources brought to their target weights."""
    from clickpulse.llm.mixing import mix_sources

    return mix_sources(documents(spark, root))


def removed_length(removed: str) -> Column:
    """Total length of an array of ``{start, stop}`` intervals."""
    return F.aggregate(removed, F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses to 20-word passages that occur earlier."""
    from clickpulse.llm.passages import repeated_passages

    cut = repeated_passages(documents(spark, root))
    return cut.select("doc_id", "n_words", removed_length("removed").alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def shared_string_dedup(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses to 50-byte strings that earlier documents hold."""
    from clickpulse.llm.suffixes import shared_strings

    cut = shared_strings(documents(spark, root))
    return cut.select(
        "doc_id",
        "n_bytes",
        removed_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_encoding(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of ids and decoded text of each document.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and defaults to the
    environment variable ``TOKENIZER_DIR``.
    """
    from clickpulse.llm.bpe import encode_texts

    encoded = encode_texts(documents(spark, root), f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    from clickpulse.llm.simhash import near_duplicates

    groups = near_duplicates(documents(spark, root))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def bucket(doc_id: str, buckets: int) -> Column:
    """A stable part of the ids, to hold documents out of training."""
    return F.crc32(F.col(doc_id).cast("string")) % buckets


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document; a quarter of the labels is held out."""
    from clickpulse.llm.quality import THRESHOLD, fit_quality, quality_score

    docs = documents(spark, root)
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    held_out = F.coalesce(bucket("doc_id", 4) == 2, F.lit(False))
    model = fit_quality(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document; a third of the documents is held out."""
    from clickpulse.llm.language import fit_languages, identify_languages

    docs = documents(spark, root)
    held_out = F.coalesce(bucket("doc_id", 3) == 1, F.lit(False))
    model = fit_languages(docs.filter(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    from clickpulse.llm.neighbours import nearest_neighbours

    vectors = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log-likelihood of each document; a fifth of the documents is held out."""
    from clickpulse.llm.likelihood import score_texts

    held_out = F.coalesce(bucket("doc_id", 5) == 1, F.lit(False))
    docs = documents(spark, root)
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

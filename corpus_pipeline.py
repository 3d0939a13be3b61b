"""The corpus pipeline: from raw documents to the token ids of a training mix.

Each stage takes the documents its predecessor kept and returns those it
keeps, with the columns of ``documents``; the last returns token ids.  ``run``
applies all stages and writes what each keeps to the shared checkpoint folder,
so a later stage never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickpulse.llm.bpe import encode_texts
from clickpulse.llm.exact_dedup import drop_exact_copies
from clickpulse.llm.mixing import mix_sources
from clickpulse.llm.quality import fit_quality, keep_good
from clickpulse.llm.simhash import drop_near_duplicates
from clickpulse.session import work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose text the quality classifier rejects."""
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    return keep_good(docs, fit_quality(docs, labels))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that is equal but for white space."""
    return drop_exact_copies(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: three-word shingles,
    fingerprints that differ in two bits at most."""
    return drop_near_duplicates(docs, shingle=3, max_distance=2)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, in random order."""
    return mix_sources(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of each document of the mix."""
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), decode=False)
    return encoded.select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", keep_one_of_equal_texts),
    ("near_dedup", keep_one_of_near_duplicates),
    ("mix", mix_to_target_weights),
    ("encode", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

"""From raw documents to training tokens.

Five stages, each over all documents that the one before it kept:

1. Documents of low quality, and toxic ones, go.
2. Of near copies, one document stays.
3. Documents that hold benchmark text go.
4. Secrets in the texts are masked.
5. Texts become token ids.

Every stage is written to the shared checkpoint folder and read again, so a lost
machine costs one stage at most. Nulls, blank texts, repeated rows and further
columns are treated as the operators state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.llm import decontaminate, secrets, sentencepiece_codec, simhash, site_quality
from escrutinio.session import checkpoint_dir
from escrutinio.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without those that their text and site mark as low quality or toxic."""
    return site_quality.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without those that hold benchmark text."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with secrets masked; the count of characters follows the text."""
    masked = secrets.mask_secrets(docs, secrets.learn_pairs(secrets.labelled_strings(docs)))
    return masked.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else masked


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with the token ids of their texts."""
    return sentencepiece_codec.encode(docs, sentencepiece_codec.default_model())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret masking", mask_secrets),
    ("tokenization", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

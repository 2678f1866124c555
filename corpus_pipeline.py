"""From raw documents to packed training sequences.

Every stage reads what the one before it wrote and returns rows with the
columns of the documents table; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rallyscope.llm import decontamination, jaccard, packing, quality, secrets
from rallyscope.llm.storage import free_name, read_table, staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, root, "labels"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group linked by similar text."""
    return jaccard.keep_one(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = free_name(docs, "passages")
    marked = decontamination.find_passages(docs, read_table(spark, root, "benchmark"), result=found)
    return marked.filter(F.size(f"{found}.ranges") == 0).drop(found)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Overwrite credentials in the texts."""
    return secrets.mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the token stream into training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table, each written before the next begins."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)

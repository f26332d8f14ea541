"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before it kept, and the folder of the input tables.  All but the
last return documents with the columns of the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petrostar.llm.importance import select_documents
from petrostar.llm.near_duplicates import drop_near_duplicates
from petrostar.llm.packing import pack_documents
from petrostar.llm.quality_rules import keep_good_documents
from petrostar.llm.tables import read_table, write_and_reread
from petrostar.llm.vocabulary import vocabulary_path
from petrostar.session import fresh_dir


def classify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose words resemble those of documents labelled good."""
    return select_documents(docs, read_table(spark, sf_dir, "labels"))


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules learned from all labelled
    documents, also those that the classifier dropped.

    A null or empty text fails, as it has too few words; repeated rows fare alike.
    """
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"), read_table(spark, sf_dir, "documents"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the
    smallest id; repeated rows count as copies."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents' tokens into sequences of at most 2048; a null or
    empty text is a document of its end token alone."""
    return pack_documents(docs, vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", classify),
    ("quality rules", apply_rules),
    ("near-duplicate removal", drop_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored."""
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_and_reread(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs

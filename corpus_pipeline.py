"""Training sequences from raw documents: reject junk, drop copies, hide secrets, pack.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read back as the next stage's ``docs``. All but the last
return the columns of the documents table. A stage's work tables are removed
when the next one starts, whose ``docs`` don't depend on them any more.

NULL texts count as empty in every stage, repeated rows as copies; an empty
table passes through all stages and gives no sequences.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from comptoir.llm.exact_duplicates import drop_duplicates
from comptoir.llm.near_duplicates import drop_near_duplicates
from comptoir.llm.packing import pack_documents
from comptoir.llm.quality_rules import keep_good
from comptoir.llm.queries import tokenizer_file
from comptoir.llm.secret_scans import redact_secrets
from comptoir.llm.support import discard, kept_tables, stored
from comptoir.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_left_over: list[DataFrame] = []


def stage(function: Stage) -> Stage:
    """``function`` as a stage that first removes the work tables of the stage before it."""

    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        discard(*_left_over)
        _left_over.clear()
        with kept_tables() as made:
            result = function(spark, docs, tables_dir)
        _left_over.extend(made)
        return result

    return run_stage


@stage
def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good(docs)


@stage
def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_duplicates(docs)


@stage
def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs)


@stage
def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by the kind of secret."""
    return redact_secrets(docs)


@stage
def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens, packed into training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("secrets", secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, function in STAGES:
        docs = stored(function(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

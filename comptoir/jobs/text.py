"""Text jobs over a tables folder (lines as rows) or over a folder of plain text files.

Each job ``name(spark, tables_dir)`` reads the tables it needs from
``tables_dir`` (one ``<table>.parquet`` dataset per table, read with its
declared schema) and returns the report built by the function of the same
name in ``comptoir.plans.text``, whose docstring says what it computes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.plans import text
from comptoir.session import work_path
from comptoir.sources.files import text_scan
from comptoir.sources.sinks import text_sink
from comptoir.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.word_counts(_lines(spark, tables_dir))


def word_count_of_files(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every text file under ``folder``, read one row per line."""
    return text.word_counts(text_scan(spark, folder))


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.word_count_by_file(_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return text.top_words(_lines(spark, tables_dir), k)


def file_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return text.file_keywords(_lines(spark, tables_dir), k)


def token_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token with its line id and position (``comptoir.plans.text.token_positions``)."""
    return text.token_positions(_lines(spark, tables_dir))


def token_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.word_pairs(_lines(spark, tables_dir))


def sentence_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.sentence_features(_lines(spark, tables_dir))


def line_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.line_length_stats(_lines(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.approx_distinct_words(_lines(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    return text.approx_top_words(_lines(spark, tables_dir), k)


def read_text_lines(spark: SparkSession, output: str) -> DataFrame:
    """Lines written by ``text_sink`` read back, one row per line."""
    return spark.read.option("lineSep", "\n").text(output)


def word_count_text_export(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the word counts as '(word,n)' lines; fails if ``output`` exists. Returns the lines read back."""
    output = output or work_path(spark, "word_counts_text")
    text_sink(text.word_count_lines(text.word_counts(_lines(spark, tables_dir))), output)
    return read_text_lines(spark, output)


def marks_text_export(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the marks as '(name,subject,mark)' lines; fails if ``output`` exists. Returns the lines read back."""
    output = output or work_path(spark, "marks_text")
    text_sink(text.marks_lines(read_table(spark, tables_dir, "student_marks")), output)
    return read_text_lines(spark, output)


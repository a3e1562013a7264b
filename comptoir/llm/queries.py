"""The corpus operators applied to the tables ``documents`` and ``pages`` of a folder."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm import (
    collocations,
    exact_duplicates,
    license_scans,
    near_duplicates,
    packing,
    ppm_scoring,
    quality_rules,
    secret_scans,
    sentencepiece_coding,
    simhash,
    url_filters,
    warc_archives,
    word_runs,
)
from comptoir.session import work_path
from comptoir.sources.tables import read_table

# Hosts and sections to crawl and to leave out.
URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))


def held_out() -> Column:
    """True for the documents that scoring models are not trained on: one in seven, by a hash of the id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filters.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = sentencepiece_coding.decode_ids(sentencepiece_coding.encode_texts(read_table(spark, tables_dir, "documents"), model), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document, with counts of the base kinds."""
    found = secret_scans.with_secret_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = [r.kind for r in secret_scans.BASE_RULES]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base_spans = F.filter("spans", lambda s: s["kind"].isin(base))
    return found.select(
        "row.doc_id", *map(count, base), F.sha2(secret_scans.spans_text(base_spans), 256).alias("base_sha256"), secret_scans.spans_text(F.col("spans")).alias("spans")
    )


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written as WARC archives and their captures read back, in order of url and time."""
    folder = work_path(spark, "archives")
    warc_archives.write_archives(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"), folder, datetime.now(timezone.utc))
    return warc_archives.read_captures(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document under models of those that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scores = ppm_scoring.score_texts(docs, docs.filter(~held_out()))
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document is or names."""
    return license_scans.find_licenses(read_table(spark, tables_dir, "documents"), license_scans.known_licenses(spark))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near duplicates of each document."""
    return near_duplicates.find_near_duplicates(read_table(spark, tables_dir, "documents"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of each document, and the one that stays."""
    found = exact_duplicates.find_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traits and verdict of each document."""
    judged = quality_rules.judge_quality(read_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Per document its repeated stretches: how many, the one with most periods, and digests of all and of the text without them."""
    found = word_runs.text_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length DIV strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document, and the component of those that close fingerprints link."""
    found = simhash.fingerprint_components(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of each language."""
    return collocations.find_collocations(read_table(spark, tables_dir, "documents"))

"""Incremental landing copies what is new or changed, and nothing else."""

from __future__ import annotations

import os

from comptoir.sources.landing import land_new_files, landed_file_counts, read_landed_files
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType())])


def put(folder, name, text, at):
    path = folder / name
    path.write_text("id,note\n" + text, encoding="utf-8")
    os.utime(path, (at, at))


def counts(spark, dest):
    return {tuple(r) for r in landed_file_counts(spark, dest, SCHEMA).collect()}


def test_only_new_and_changed_files_are_copied(spark, tmp_path):
    source, dest = tmp_path / "files", str(tmp_path / "landed")
    source.mkdir()
    assert land_new_files(spark, str(source), dest, SCHEMA) == 0
    assert counts(spark, dest) == set()

    put(source, "same.csv", "1,a\n2,b\n", 1000)
    put(source, "touched 1+1.csv", '3,"two\nlines"\n4,\n', 1000)
    put(source, "grown[1].csv", "5,e\n", 1000)
    put(source, "emptied.csv", "6,f\n6,f\n", 1000)
    assert land_new_files(spark, str(source), dest, SCHEMA) == 4
    assert land_new_files(spark, str(source), dest, SCHEMA) == 0

    put(source, "touched 1+1.csv", '3,"two\nlines"\n4,\n', 2000)
    # Of the same length as before, so that only the time and the lines tell.
    put(source, "grown[1].csv", "7,e\n", 2000)
    put(source, "emptied.csv", "", 2000)
    put(source, "new.csv", "8,h\n8,h\n", 2000)
    assert land_new_files(spark, str(source), dest, SCHEMA) == 3
    assert land_new_files(spark, str(source), dest, SCHEMA) == 0

    assert counts(spark, dest) == {("same.csv", 2, 1), ("touched 1+1.csv", 2, 1), ("grown[1].csv", 1, 2), ("emptied.csv", 0, 2), ("new.csv", 2, 2)}
    rows = sorted(tuple(r) for r in read_landed_files(spark, dest, SCHEMA).select("id", "note").fillna("NULL").collect())
    assert rows == [(1, "a"), (2, "b"), (3, "two\nlines"), (4, "NULL"), (7, "e"), (8, "h"), (8, "h")]


def test_files_copied_by_a_stopped_run_are_copied_again(spark, tmp_path):
    source, dest = tmp_path / "files", tmp_path / "landed"
    source.mkdir()
    put(source, "a.csv", "1,a\n", 1000)
    # A run that stopped before it was recorded leaves copies under its number.
    spark.createDataFrame([(9, "old", "a.csv")], "id long, note string, _file string").write.partitionBy("_file").parquet(f"{dest}/copies/_run=1")
    assert counts(spark, str(dest)) == set()
    assert land_new_files(spark, str(source), str(dest), SCHEMA) == 1
    assert [tuple(r) for r in read_landed_files(spark, str(dest), SCHEMA).select("id", "note").collect()] == [(1, "a")]

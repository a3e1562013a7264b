"""Records of delimited files whose values may span lines, read in parts by many tasks.

Where a part of a file starts, only the text before it tells whether a quoted
value is open. A first pass therefore works out, for each part, how it ends in
either case; chained together, these few answers say how each part starts. A
record that runs past the end of its part is completed there from the first
lines of the next.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

from pyspark import RDD
from pyspark.sql import SparkSession


def quote_state(sep: str = ",") -> Callable[[str, bool], bool]:
    """A function of a line, and whether a quoted value is open before it, that says whether one is open after it."""
    s, inside = re.escape(sep), r'"[^"]*+(?:""[^"]*+)*+'
    open_at_end = re.compile(rf'(?:(?:{inside}"[^{s}]*+|[^"{s}][^{s}]*+|){s})*+{inside}').fullmatch
    return lambda line, was_open: bool(open_at_end('"' + line if was_open else line)) if '"' in line else was_open


def csv_records(spark: SparkSession, path: str, sep: str = ",", part_bytes: int = 64 << 20) -> RDD[str]:
    """The records of a file, or of all files of a folder, one string each, line breaks inside quotes included.

    The first record is the header; those of further files are left out. It
    ends with a line feed, so that it differs from a row of the same text.
    Values with a separator, quote or line break are quoted, and quotes inside
    them doubled. Lines end with a line feed, or a carriage return and one.
    """
    lines = spark.sparkContext.newAPIHadoopFile(
        path,
        "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
        "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text",
        conf={"textinputformat.record.delimiter": "\n", "mapreduce.input.fileinputformat.split.maxsize": str(part_bytes)},
    )
    is_open = quote_state(sep)

    def ends(numbered: Iterator[tuple[int, str]]) -> Iterator[tuple[bool, bool, bool]]:
        starts_file, if_closed, if_open = False, False, True
        for at, line in numbered:
            starts_file = starts_file or at == 0
            if '"' in line:
                if_closed, if_open = is_open(line, if_closed), is_open(line, if_open)
        yield starts_file, if_closed, if_open

    def rest_of_record(numbered: Iterable[tuple[int, str]]) -> tuple[list[str], bool]:
        """The lines up to the end of the value that is open before them, and whether it ends."""
        found = []
        for _, line in numbered:
            found.append(line)
            if not is_open(line, True):
                return found, True
        return found, False

    continued, opened = [], False
    for part, (starts_file, if_closed, if_open) in enumerate(lines.mapPartitions(ends).collect()):
        opened = opened and not starts_file
        if opened:
            continued.append(part)
        opened = if_open if opened else if_closed
    first_lines = spark.sparkContext.runJob(lines, lambda numbered: [rest_of_record(numbered)], continued) if continued else []
    # By part, the lines of the following parts that complete its last record.
    missing: dict[int, list[str]] = {}
    for part, (found, complete) in reversed(list(zip(continued, first_lines, strict=True))):
        missing[part - 1] = found if complete else found + missing.get(part, [])

    def records(part: int, numbered: Iterator[tuple[int, str]]) -> Iterator[str]:
        numbered = chain(numbered, ((-1, line) for line in missing.get(part, [])))
        if part in continued:
            rest_of_record(numbered)
        record, header, opened = [], False, False
        for at, line in numbered:
            header = header or at == 0
            opened = is_open(line, opened)
            record.append(line)
            if not opened:
                text = "\n".join(record).removesuffix("\r")
                if not header:
                    yield text
                elif part == 0:
                    yield text + "\n"
                record, header = [], False
        if record:
            yield "\n".join(record)

    return lines.mapPartitionsWithIndex(records)

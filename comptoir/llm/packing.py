"""Packing of tokenized documents into training sequences of a fixed length.

Harmonic packing: a piece of n tokens belongs to class k when k pieces of its
length, but not k + 1, fit into a sequence of C tokens (C/(k+1) < n <= C/k).
A sequence of class k always takes exactly k pieces, so that every task fills
its own sequences while it reads, without a shuffle and without knowing the
other tasks. A document is cut so that its pieces just fill their classes:
full sequences first, then a piece of C // (k+1) tokens, and so on until the
rest falls into a class so fine that it wastes little.

What a task has left at its end -- less than one sequence per class -- is laid
end to end and cut at sequence borders, so each task pads one sequence at most.
"""

from __future__ import annotations

import os
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.support import TokenTable, packed

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# Pieces of a class from which on no further cut is worth it: at most 1/17 of such a sequence is padding.
FINEST_CLASS = 16
# Marks that may end a word. The apostrophe is none of them, as "'s" and the like are units.
MARKS = ".,!?;:#*$%&|<>"
# Memory of the word table of a worker.
TABLE_BYTES = 60_000_000
# Text that is split into words at a time.
TEXT_BYTES = 1_000_000
PIECE_COLUMNS = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def plain_letters(tokenizer: Tokenizer) -> dict[str, str]:
    """What the tokenizer hands to its model for each letter, if it treats the letters of a word one by one.

    Only letters below U+0300, where combining marks begin: none of these joins with its neighbour.
    """

    def pieces(text: str) -> list[str]:
        normal = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [p for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal)] if tokenizer.pre_tokenizer else [normal]

    single = {c: pieces(c) for c in map(chr, range(0x300)) if c.isalpha()}
    letters = {c: p[0] for c, p in single.items() if len(p) == 1}
    return letters if pieces("".join(letters)) == ["".join(letters.values())] else {}


def word_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[bytes]]:
    """Token ids of each of many words.

    Words of ``plain_letters`` alone go straight to the tokenizer's model, which
    takes a third of the time.
    """
    letters, tokenize = plain_letters(tokenizer), tokenizer.model.tokenize

    def encode(words: list[str]) -> list[bytes]:
        ids, others = {}, []
        for word in words:
            try:
                ids[word] = packed([t.id for t in tokenize("".join([letters[c] for c in word]))])
            except KeyError:
                others.append(word)
        ids.update(zip(others, (packed(e.ids) for e in tokenizer.encode_batch_fast(others, add_special_tokens=False)), strict=True))
        return [ids[w] for w in words]

    return encode


@lru_cache(maxsize=1)
def word_table(tokenizer_file: str) -> TokenTable:
    """Token ids by word; lives as long as the worker process, so that later tasks find most words in it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return TokenTable(word_encoder(Tokenizer.from_file(tokenizer_file)), TABLE_BYTES)


@lru_cache(maxsize=1)
def letters_with_signs() -> str:
    """The letters that aren't one when normalized and in lower case."""
    return "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isalpha() and not unicodedata.normalize("NFC", c).lower().isalpha())


def word_parts(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Words without their final punctuation marks, A-Z in lower case, and the marks.

    Words that aren't all letters stay whole, as do those with letters of which a
    tokenizer makes a letter and a sign, which it joins to the marks: "क़" when it
    normalizes, "İ" in lower case.
    """
    stems = pc.utf8_rtrim(words, MARKS)
    plain = pc.and_not(pc.utf8_is_alpha(stems), pc.match_substring_regex(stems, f"[{letters_with_signs()}]"))
    marks = pc.replace_substring_regex(words, f"[^{MARKS}]+", "")
    return pc.if_else(plain, pc.ascii_lower(stems), words), pc.if_else(plain, marks, "")


def in_order(values: np.ndarray, ends: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of ``values``, given by their ends, put in another order; any may occur many times or never."""
    lengths = np.diff(ends, prepend=0)
    new_lengths = lengths[order]
    new_ends = np.cumsum(new_lengths)
    shift = np.repeat((ends - lengths)[order] - (new_ends - new_lengths), new_lengths)
    return values[shift + np.arange(len(shift))], new_ends


def text_ids(texts: pa.Array, table: TokenTable) -> Iterator[bytes]:
    """Token ids of each text. Every distinct word is looked up once, spellings with other capitals or marks together."""
    words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
    coded = words.flatten().dictionary_encode()
    parts = pa.concat_arrays(word_parts(coded.dictionary)).dictionary_encode()
    chunks = parts.dictionary.to_pylist()
    table.learn(chunks)
    ids = [table[c] for c in chunks]

    part_ends = np.cumsum([len(i) // 4 for i in ids], dtype=np.int64)
    of_words, ends = in_order(np.frombuffer(b"".join(ids), "<u4"), part_ends, parts.indices.to_numpy().reshape(2, -1).T.reshape(-1))
    of_texts, ends = in_order(of_words, ends[1::2], coded.indices.to_numpy())
    borders = np.append(0, ends)[np.cumsum(np.append(0, pc.list_value_length(words).to_numpy()))]
    for start, end in pairwise(borders.tolist()):
        yield of_texts[start:end].tobytes()


def some_texts_at_a_time(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows (id, text) in batches of about ``TEXT_BYTES``."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(), dtype=np.int64)
        borders = np.flatnonzero(np.diff(size // TEXT_BYTES)) + 1
        for start, end in pairwise([0, *borders.tolist(), batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)


def piece_lengths(tokens: int, capacity: int, finest: int = FINEST_CLASS) -> list[int]:
    """Lengths of the pieces that a document of ``tokens`` tokens is cut into, in order."""
    pieces = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        k = capacity // rest
        cut = rest if k >= finest or capacity // k == rest else capacity // (k + 1)
        pieces.append(cut)
        rest -= cut
    return pieces


class _Packer:
    """The open sequences of one task."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.sequence = first_sequence
        self.open: dict[int, list[tuple]] = {}
        self.done: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, doc_tokens, ids in pieces:
            length = len(ids) // 4
            self.done.append((doc, start, length, doc_tokens, self.sequence, offset, ids))
            offset += length
        self.sequence += 1

    def add(self, doc, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        for length in piece_lengths(total, self.capacity):
            k = self.capacity // length
            group = self.open.setdefault(k, [])
            group.append((doc, start, total, ids[4 * start : 4 * (start + length)]))
            start += length
            if len(group) == k:
                self.close(self.open.pop(k))

    def finish(self) -> None:
        pieces, room = [], self.capacity
        for doc, start, total, ids in (p for k in sorted(self.open) for p in self.open[k]):
            while ids:
                part, ids = ids[: 4 * room], ids[4 * room :]
                pieces.append((doc, start, total, part))
                start, room = start + len(part) // 4, room - len(part) // 4
                if not room:
                    self.close(pieces)
                    pieces, room = [], self.capacity
        if pieces:
            self.close(pieces)
        self.open = {}

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*self.done, strict=True)) or [[] for _ in schema]
        self.done = []
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    ``tokenizer_file`` is a ``tokenizers`` JSON file present on every
    executor. It must ignore letter case, and its tokens must not span white
    space or the border between a letter and a punctuation mark. One row per
    piece: the document's id (a 64-bit integer, NULL allowed), ``start`` and
    ``length`` of the piece in the document's tokens, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence and the token ``ids`` as
    little-endian unsigned 32-bit integers. A NULL or empty text is the end
    token alone; repeated rows are packed as often as they occur; an empty
    table gives no rows. Other columns are not read.
    """
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(tokenizer_file)
        schema = pa.schema([("doc_id", pa.int64())] + [(n, pa.int64()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())])
        packer = _Packer(capacity, TaskContext.get().partitionId() << 33)
        for batch in some_texts_at_a_time(batches):
            for doc, ids in zip(batch.column(0).to_pylist(), text_ids(batch.column(1), table), strict=True):
                packer.add(doc, ids + end)
                if len(packer.done) >= 5_000:
                    yield packer.take(schema)
        packer.finish()
        yield packer.take(schema)
        # The worker lives on; what Arrow still holds goes back to the system.
        pa.default_memory_pool().release_unused()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(pack, f"doc_id long, {PIECE_COLUMNS}")

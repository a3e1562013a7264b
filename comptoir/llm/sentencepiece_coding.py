"""SentencePiece token ids of whole texts, and back to text.

In the model each word starts with a white-space marker, and no piece holds a
marker after another character. Merges therefore never cross the point where
a marker follows a word, so a text can be cut there, each distinct marked word
segmented once, and the ids put back by position. ``encode_texts`` refuses a
model whose pieces break that rule.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.support import TokenTable, packed

MARKER = "▁"
# Memory of a worker's table of words.
TABLE_BYTES = 160_000_000
_MARKED_WORD = re.compile(" +[^ ]*")


def marked_words(text: str) -> list[str]:
    """The marked words of a text, each without its first marker: the form whose encoding starts with one.

    A marker in the text itself encodes like a space and is treated as one.
    """
    if not text:
        return []
    text = text.replace(MARKER, " ")
    if "  " in text or text[0] == " ":
        return [w[1:] for w in _MARKED_WORD.findall(" " + text)]
    return text.split(" ")


@lru_cache(maxsize=1)
def load_model(model_file: str):
    """The model's processor; lives as long as the worker process."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model_file)


@lru_cache(maxsize=1)
def marked_word_table(model_file: str) -> TokenTable:
    """Token ids by marked word; lives as long as the worker process."""
    model = load_model(model_file)
    if any(re.search(f"[^{MARKER}]{MARKER}", model.id_to_piece(i)) for i in range(model.get_piece_size())):
        raise ValueError("pieces of this model span words; texts can't be encoded word by word")
    marker = packed([model.piece_to_id(MARKER)])
    return TokenTable(lambda words: [packed(i) if w else marker for w, i in zip(words, model.encode(words, num_threads=1), strict=True)], TABLE_BYTES)


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids): the token ids of every text followed by the model's end id.

    The ids are those of ``SentencePieceProcessor.encode(text, add_eos=True)``.
    ``model_file`` must be present on every executor. A NULL text counts as
    empty and gives the end id alone; repeated rows and NULL ids are kept;
    other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, end = marked_word_table(model_file), packed([load_model(model_file).eos_id()])
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                coded = [table.ids(marked_words(t or "")) + end for t in batch.column(1).to_pylist()]
                ends = np.cumsum([0] + [len(c) // 4 for c in coded]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(coded), dtype="<i4")))
                yield pa.record_batch([batch.column(0), ids], names=["doc_id", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``text``: what the model's ``decode`` makes of the ids; NULL ids give ''."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_file)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                ids, ends = batch.column(1).flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(batch.column(1)), 0))
                texts = [model.decode(ids[a:b].tolist()) if b > a else "" for a, b in zip([0, *ends], ends, strict=False)]
                yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, text string")

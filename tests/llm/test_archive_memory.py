"""Archives are read record by record."""

from __future__ import annotations

import gzip
import tracemalloc

import pytest

from comptoir.llm.warc_archives import read_records


def record(number: int, block: bytes) -> bytes:
    head = f"WARC/1.1\r\nWARC-Record-ID: <urn:page:{number}>\r\nWARC-Target-URI: http://a.example/: x\r\nContent-Length: {len(block)}"
    return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_blocks_may_hold_anything(pack):
    blocks = [b"", b"\r\n\r\n", record(9, b"inner"), b"\n" * 1000, "é😀".encode()]
    found = list(read_records(pack(b"".join(record(n, b) for n, b in enumerate(blocks)))))
    assert [b for _, b in found] == blocks
    assert found[3][0]["WARC-Record-ID"] == "<urn:page:3>" and found[3][0]["WARC-Target-URI"] == "http://a.example/: x"
    assert list(read_records(pack(b""))) == []


def test_a_cut_off_archive_is_an_error():
    with pytest.raises(ValueError, match="cut off"):
        list(read_records(record(1, b"whole") + record(2, b"half of it")[:-8]))


def test_large_pages_are_not_unpacked_together():
    archive = gzip.compress(b"".join(record(n, bytes([n]) * 4_000_000) for n in range(20)))
    tracemalloc.start()
    try:
        assert sum(len(block) for _, block in read_records(archive)) == 80_000_000
        assert tracemalloc.get_traced_memory()[1] < 20_000_000
    finally:
        tracemalloc.stop()

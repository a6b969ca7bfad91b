"""Tests for WARC round trips and recovery, using synthetic pages and deliberate corruption."""

import gzip
import io
import random
import tracemalloc
from itertools import accumulate

import pytest

from plumeline.llm import warc
from plumeline.llm.warc_format import (
    Gap,
    Record,
    encode_record,
    recover_records,
    sha1_base32,
)
from tests.llm.texts import make_random_text, with_clashing_columns
from tests.rows import values


def make_record(record_id: int, block: bytes, compress: bool) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:n:{record_id}>",
        "WARC-Date": "2025",
    }
    return encode_record(headers, block, compress)


def salvage_bytes(content: bytes, **options) -> list[Record | Gap]:
    return list(recover_records(io.BytesIO(content), **options))


def make_pages_df(spark, *rows: tuple):
    return spark.createDataFrame(list(rows), "page_id long, url string, html string")


CORRUPTIONS = {
    "flipped byte": lambda data: data[:-20] + bytes([data[-20] ^ 1]) + data[-19:],
    "cut end": lambda data: data[:-30],
    "cut header": lambda data: data[:40],
    "lost start": lambda data: data[5:],
    "zeroed": lambda data: bytes(20_000),
    "false starts": lambda data: b"WARC/1.0\r\n\x1f\x8b\x08" * 300,
}


@pytest.mark.parametrize("compress", [False, True])
@pytest.mark.parametrize("damage", CORRUPTIONS)
def test_quarantines_exactly_the_corrupt_byte_ranges(damage, compress):
    blocks = [make_random_text(i, 300 * i + 20).encode() for i in range(9)]
    records = [make_record(i, block, compress) for i, block in enumerate(blocks)]
    records[::4] = map(CORRUPTIONS[damage], records[::4])
    end_offsets = list(accumulate(map(len, records)))
    entries = salvage_bytes(b"".join(records))
    assert [(entry.start, entry.end) for entry in entries] == list(
        zip([0, *end_offsets], end_offsets)
    )
    assert [getattr(entry, "payload", None) for entry in entries] == [
        block if i % 4 else None for i, block in enumerate(blocks)
    ]


def test_random_corruption_yields_all_intact_records_and_no_spurious_ones():
    rng = random.Random(0)
    blocks = [make_random_text(i, 40).encode() for i in range(12)]
    records = [make_record(i, block, i % 2 == 0) for i, block in enumerate(blocks)]
    end_offsets = list(accumulate(map(len, records)))
    content = b"".join(records)
    for _ in range(500):
        start = rng.randrange(len(content))
        end = start + rng.randrange(300)
        corrupted = content[:start] + rng.randbytes(rng.randrange(50)) + content[end:]
        entries = salvage_bytes(corrupted)
        payloads = {entry.payload for entry in entries if isinstance(entry, Record)}
        intact = {
            x
            for x, a, b in zip(blocks, [0, *end_offsets], end_offsets)
            if b <= start or a >= end
        }
        assert intact <= payloads <= set(blocks)
        assert [0, *(e.end for e in entries)] == [
            *(e.start for e in entries),
            len(corrupted),
        ]


@pytest.mark.parametrize("junk", range(8180, 8196))
def test_finds_record_start_across_read_buffer_boundary(junk):
    gap, record = salvage_bytes(b"?" * junk + make_record(0, b"text", False))
    assert gap == Gap(0, junk, "no version line") and record.payload == b"text"


def test_handles_nested_records_shared_gzip_members_and_oversized_records():
    inner = make_record(1, b"inner", False)
    assert [entry.payload for entry in salvage_bytes(make_record(0, inner, False))] == [
        inner
    ]
    assert [entry.payload for entry in salvage_bytes(gzip.compress(inner * 2))] == [
        b"inner"
    ] * 2
    oversized, next_record = salvage_bytes(
        make_record(0, bytes(10**6), True) + inner, max_record_bytes=1000
    )
    assert (oversized.payload_bytes, oversized.payload_sha1) == (
        10**6,
        sha1_base32(bytes(10**6)),
    )
    assert oversized.payload is None and next_record.payload == b"inner"
    assert salvage_bytes(b"") == []


@pytest.mark.parametrize("compress", [False, True])
def test_oversized_records_are_validated_in_bounded_memory(compress):
    oversized = make_record(0, make_random_text(0, 20_000).encode() * 300, False)
    # The second record is truncated, so its declared length runs into the next two records.
    content = oversized + oversized[:5000] + make_record(1, b"small", False) + oversized
    stream = io.BytesIO(gzip.compress(content, 1) if compress else content)
    tracemalloc.start()
    entries = list(recover_records(stream, max_record_bytes=1000))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [entry.payload for entry in entries if isinstance(entry, Record)] == [
        None,
        b"small",
        None,
    ]
    assert [entry.reason for entry in entries if isinstance(entry, Gap)] == [
        "bad length"
    ]
    assert peak_bytes < 20_000_000 < len(oversized)


def test_oversized_page_and_its_revisit_preserve_size_and_digest(spark, tmp_path):
    html = "é" * 1_000_000
    warc.write_archives(
        make_pages_df(spark, (1, "u", html), (2, "u", html)), str(tmp_path)
    )
    entries_df = warc.read_archives(spark, str(tmp_path), max_record_bytes=1000)
    resolved_df = warc.resolve_revisits(entries_df, "payload_bytes")
    assert values(resolved_df, "record_type", "payload_bytes", "payload_digest") == [
        (record_type, 2_000_000, sha1_base32(html.encode()))
        for record_type in ("response", "revisit")
    ]


@pytest.mark.parametrize("level", [0, 6])
def test_truncated_gzip_member_yields_each_complete_record_once(level):
    blocks = [make_random_text(i, 200).encode() for i in range(21)]
    member = gzip.compress(
        b"".join(make_record(*entry, False) for entry in enumerate(blocks)), level
    )
    truncate_at = len(member) // 2
    *recovered, gap, next_record = salvage_bytes(
        member[:truncate_at] + make_record(21, b"next", True)
    )
    assert [entry.payload for entry in recovered] == blocks[:10]
    assert (gap.start, gap.end, next_record.payload) == (0, truncate_at, b"next")


def test_records_without_digest_require_intact_gzip_member():
    content = b"".join(make_record(i, b"text", False) for i in range(3))
    member = gzip.compress(content.replace(b"WARC-Block-Digest", b"Remark"))
    assert [entry.payload for entry in salvage_bytes(member)] == [b"text"] * 3
    assert salvage_bytes(member[:-8] + bytes(8)) == [
        Gap(0, len(member), "corrupt member")
    ]
    assert salvage_bytes(gzip.compress(b"")) == [Gap(0, 20, "no version line")]


def test_reads_large_gzip_member_in_bounded_memory_and_skips_corrupt_record():
    records = [make_record(i, b"ab" * 50_000, False) for i in range(500)]
    records[7] = records[7].replace(b"abab", b"aaaa")
    member = gzip.compress(b"".join(records), 1)
    tracemalloc.start()
    *record_ids, gap = (
        entry.fields["warc-record-id"] if isinstance(entry, Record) else entry
        for entry in recover_records(io.BytesIO(member), max_record_bytes=200_000)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert record_ids == [f"<urn:n:{i}>" for i in range(500) if i != 7]
    assert gap == Gap(0, len(member), "wrong block digest") and peak_bytes < 20_000_000


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_pages_round_trip_and_duplicates_refer_to_max_id(
    spark, tmp_path, compress
):
    long_html = "é" * 2_000_000
    warc_like_html = "<p>\r\n\r\nWARC/1.1\r\n</p>"
    pages_df = make_pages_df(
        spark,
        (1, None, None),
        (2, "http://example.org/a b\r\nWARC-Type: x", ""),
        (-3, "u", warc_like_html),
        (4, "u", warc_like_html),
        (4, "u", warc_like_html),
        (5, "u", long_html),
        (None, "u", "no id"),
    )
    output_dir = str(tmp_path / "new archives")
    pages_df = with_clashing_columns(pages_df)
    files_df = warc.write_archives(
        pages_df, output_dir, compress=compress, file_bytes=1
    )
    assert values(files_df, "records") == [1] * 5
    resolved_df = warc.resolve_revisits(
        warc.read_archives(spark, output_dir), "payload"
    )
    resolved_df = resolved_df.withColumns(
        {name: warc.parse_page_id(name) for name in ("record_id", "refers_to")}
    )
    assert values(
        resolved_df, "record_id", "record_type", "refers_to", "url", "payload"
    ) == [
        (-3, "revisit", 4, "u", warc_like_html.encode()),
        (1, "revisit", 2, "about:blank", b""),
        (2, "response", None, "http://example.org/a%20b%0D%0AWARC-Type:%20x", b""),
        (4, "response", None, "u", warc_like_html.encode()),
        (5, "response", None, "u", long_html.encode()),
    ]
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, output_dir)


def test_reader_continues_past_corruption_and_reports_the_gap(spark, tmp_path):
    records = [make_record(i, b"page %d" % i, True) for i in range(3)]
    (tmp_path / "damaged.warc.gz").write_bytes(records[0] + records[1][9:] + records[2])
    (tmp_path / "empty.warc").touch()
    entries_df = warc.read_archives(spark, str(tmp_path))
    assert values(entries_df, "payload") == [None, b"page 0", b"page 2"]
    assert values(
        warc.get_quarantined_ranges(entries_df), "start", "end", "damage"
    ) == [(len(records[0]), len(records[0] + records[1]) - 9, "no version line")]

"""WARC read, write and recovery tests. All pages and URLs are synthetic, and archives are corrupted deliberately."""

import base64
import gzip
import hashlib
import tracemalloc
import zlib
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from caregauge.llm import queries, warc
from caregauge.llm.warc_records import encode_record, salvage_records
from tests.llm.corpora import (
    by_id,
    generate_text,
    records,
    table,
    with_clashing_columns,
)

BLOCKS = [generate_text(n, 40 + 900 * (n == 2)).encode() for n in range(6)]


def record(block: bytes, level: int | None) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test:1>",
        "WARC-Date": "2020-01-01T00:00:00Z",
    }
    return encode_record(headers, block, level)


def salvage_bytes(data: bytes, max_bytes: int = 1 << 20) -> list:
    return list(
        salvage_records(lambda offset, count: data[offset : offset + count], max_bytes)
    )


def pages(spark, rows):
    return with_clashing_columns(
        table(spark, "page_id long, url string, html string", rows)
    ).repartition(2)


def sha1(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@settings(max_examples=300, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.sampled_from([None, 3]),
    st.floats(0, 1),
    st.integers(0, 400),
    st.binary(max_size=30),
)
def test_corruption_only_loses_overlapping_records(
    level, relative_offset, num_deleted, inserted
):
    parts = [record(block, level) for block in BLOCKS]
    data = b"".join(parts)
    ends = [*accumulate(map(len, parts))]
    start = int(relative_offset * len(data))
    corrupted = data[:start] + inserted + data[start + num_deleted :]
    entries = salvage_bytes(corrupted)
    intact = {
        block
        for block, part, end in zip(BLOCKS, parts, ends)
        if end <= start or end - len(part) >= start + num_deleted
    }
    assert (
        intact
        <= {entry.record.block for entry in entries if entry.record}
        <= set(BLOCKS)
    )
    assert [entry.offset for entry in entries] + [len(corrupted)] == [
        0,
        *accumulate(entry.length for entry in entries),
    ]


@pytest.mark.parametrize(
    "level, old, new, fault",
    [
        (None, b"WARC/1.1", b"WARC/9.9", "no version line"),
        (None, b"WARC-Date:", b"WARC-Date ", "malformed header"),
        (None, b"Content-Length: 5", b"Content-Length: 9", "wrong length"),
        (
            None,
            b"Content-Length: 5",
            b"Content-Length: 99999999999",
            "impossible length",
        ),
        (None, b"hello", b"jello", "wrong block digest"),
        (0, b"hello", b"jello", "corrupt member"),
    ],
)
def test_gap_reports_offset_length_and_error(level, old, new, fault):
    valid = record(b"good", level)
    corrupted = record(b"hello", level).replace(old, new)
    entries = salvage_bytes(valid + corrupted + valid)
    assert [entry.fault for entry in entries] == [None, fault, None]
    assert (entries[1].offset, entries[1].length) == (len(valid), len(corrupted))


def test_whole_file_compression_nested_records_and_oversized_records():
    outer_record = record(record(b"inner", None), None)
    single_member_entries = salvage_bytes(
        gzip.compress(outer_record + record(b"next", None))
    )
    assert [entry.record.block for entry in single_member_entries] == [
        record(b"inner", None),
        b"next",
    ]
    size_limited_entries = salvage_bytes(
        record(bytes(5000), 9) + record(b"small", 9), 1000
    )
    assert [entry.fault for entry in size_limited_entries] == [
        "impossible length",
        None,
    ]


MANY_RECORDS = [record(generate_text(n, 40).encode(), None) for n in range(200)]


def test_reads_large_gzip_member_with_bounded_memory():
    data = gzip.compress(
        record(generate_text("large", 40_000).encode(), None) * 150, compresslevel=1
    )
    tracemalloc.start()
    faults = [
        entry.fault
        for entry in salvage_records(
            lambda offset, count: data[offset : offset + count], 1 << 20
        )
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert faults == [None] * 150 and peak_bytes < 6 << 20


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("following", [[], [b"next"]])
@pytest.mark.parametrize("cut", [4, 3000])
def test_truncated_member_yields_each_intact_record_once(level, following, cut):
    member = gzip.compress(b"".join(MANY_RECORDS), level)[:-cut]
    decompressed_size = len(zlib.decompressobj(31).decompress(member))
    intact = [
        generate_text(n, 40).encode()
        for n, end in enumerate(accumulate(map(len, MANY_RECORDS)))
        if end <= decompressed_size
    ]
    entries = salvage_bytes(member + b"".join(record(block, 3) for block in following))
    assert (
        len(intact) > 150
        and [entry.record.block for entry in entries if entry.record]
        == intact + following
    )
    [gap] = [entry for entry in entries if entry.fault]
    assert (gap.member, gap.offset + gap.length) == (
        None,
        len(member),
    ) and gap.length < 600


def test_gaps_within_member_match_corrupt_records():
    parts = [
        part.replace(b"WARC-Date:", b"WARC-Date ") if n in (3, 90, 199) else part
        for n, part in enumerate(MANY_RECORDS)
    ]
    first_member = record(b"first", 3)
    starts = [0, *accumulate(map(len, parts))]
    entries = salvage_bytes(first_member + gzip.compress(b"".join(parts)))
    gaps = [
        (entry.member, entry.offset, entry.length) for entry in entries if entry.fault
    ]
    assert len(entries) == 201 and gaps == [
        (len(first_member), starts[n], len(parts[n])) for n in (3, 90, 199)
    ]


def test_record_without_digest_requires_intact_member():
    record_without_digest = MANY_RECORDS[1].replace(
        b"WARC-Block-Digest", b"Some-Other-Header"
    )
    member = gzip.compress(MANY_RECORDS[0] + record_without_digest + MANY_RECORDS[2])
    assert [entry.fault for entry in salvage_bytes(member)] == [None] * 3
    faults = [entry.fault for entry in salvage_bytes(member[:-8] + bytes(8))]
    assert faults == [
        None,
        "no block digest in a damaged member",
        None,
        "corrupt member",
    ]


@pytest.mark.parametrize("level", [None, 3])
def test_edge_case_pages_round_trip(spark, tmp_path, level):
    adversarial_html = "é\r\n\r\nWARC/1.1\r\n\x00"
    long_html = generate_text("long", 900_000)
    rows = [
        (7, "http://example.test/a b\r\nWARC-Type: x", adversarial_html),
        (3, None, adversarial_html),
        (3, None, adversarial_html),
        (None, "http://example.test/no-id", adversarial_html),
        (4, "http://example.test/4", None),
        (5, "http://example.test/5", ""),
        (6, "http://example.test/6", long_html),
    ]
    output_dir = str(tmp_path / "with space%20")
    archives = records(
        warc.write_archives(
            pages(spark, rows),
            output_dir,
            revisit_from_bytes=1,
            level=level,
            archive_bytes=900,
        )
    )
    assert (
        sum(archive["records"] for archive in archives) == len(rows) > len(archives) > 2
    )
    resolved = records(
        warc.resolve_revisits(warc.read_archives(spark, output_dir), ["payload"])
    )
    expected = [
        (n, (html or "").encode(), sha1(html), 3 if n in (7, None) else None)
        for n, _, html in rows
    ]
    actual = [
        (row["page_id"], row["payload"], row["payload_digest"], row["refers_to"])
        for row in resolved
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert {"about:blank", "http://example.test/a%20b%0D%0AWARC-Type:%20x"} < {
        row["url"] for row in resolved
    }


def test_salvages_corrupt_archive_and_logs_gap(spark, tmp_path):
    rows = [
        (n, f"http://example.test/{n}", generate_text(n % 9, 50)) for n in range(10)
    ]
    warc.write_archives(pages(spark, rows).coalesce(1), str(tmp_path))
    (archive,) = tmp_path.glob("*.warc.gz")
    assert gzip.decompress(archive.read_bytes()).count(b"WARC/1.1\r\n") == 10
    first_record = by_id(warc.read_archives(spark, str(tmp_path)), "page_id")[0]
    archive.write_bytes(
        archive.read_bytes()[:100] + bytes(20) + archive.read_bytes()[120:]
    )
    salvaged = warc.read_archives(spark, str(tmp_path))
    assert [
        (gap["offset"], gap["length"]) for gap in records(warc.quarantine_log(salvaged))
    ] == [(0, first_record["length"])]
    resolved = by_id(warc.resolve_revisits(salvaged, ["payload"]), "page_id")
    assert sorted(resolved) == list(range(1, 10))
    assert (
        resolved[9]["record_type"],
        resolved[9]["payload"],
        resolved[9]["refers_to"],
    ) == ("revisit", None, None)


def test_empty_input_writes_no_archives_and_non_empty_directory_is_rejected(
    spark, tmp_path
):
    assert warc.write_archives(pages(spark, []), str(tmp_path)).isEmpty()
    assert warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path)), ["payload"]
    ).isEmpty()
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        warc.write_archives(pages(spark, []), str(tmp_path))


def test_long_url_round_trips_and_failed_write_can_be_retried(
    spark, tmp_path, monkeypatch
):
    rows = [
        (1, "http://example.test/" + "a" * 1_100_000, "same"),
        (2, "http://example.test/2", "same"),
    ]
    pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="7 bytes in 1 gaps"
    ):
        patch.setattr(
            warc,
            "write_archives",
            lambda _, output_dir: Path(output_dir, "part.warc").write_bytes(b"rubbish"),
        )
        queries.archived_pages(spark, str(tmp_path), str(tmp_path))
    assert not list((tmp_path / "archives").iterdir())
    for _ in range(2):
        actual = by_id(
            queries.archived_pages(spark, str(tmp_path), str(tmp_path)), "page_id"
        )
        assert [
            (actual[n]["payload_bytes"], actual[n]["refers_to"]) for n in sorted(actual)
        ] == [(4, None), (4, 1)]


def test_sample_pages_round_trip(spark, sample):
    first_id_by_html, expected = {}, {}
    for page in sorted(
        records(queries.read_table(spark, sample, "pages")),
        key=lambda page: page["page_id"],
    ):
        page_id, html = page["page_id"], page["html"] or ""
        type_and_ref = (
            ("response", None)
            if first_id_by_html.setdefault(html, page_id) == page_id
            else ("revisit", first_id_by_html[html])
        )
        expected[page_id] = page_id, len(html.encode()), sha1(html), *type_and_ref
    actual = by_id(queries.archived_pages(spark, sample), "page_id")
    assert {page_id: tuple(row.values()) for page_id, row in actual.items()} == expected

import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from ebbwatch.llm import queries, warc
from tests.llm.corpus import make_dataframe, generate_text, write_tables

# Synthetic payload that mimics the boundary between two WARC records.
HTML_WITH_WARC_HEADER = (
    "<p>é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)
LONG_TEXT = generate_text(1, 40_000)
PAGES = [
    (5, "http://a.example/", HTML_WITH_WARC_HEADER),
    (3, "http://b.example/x y\r\nPage-ID: 9", HTML_WITH_WARC_HEADER),
    (None, "http://c.example/", HTML_WITH_WARC_HEADER),
    (7, None, None),
    (8, "http://d.example/ü", ""),
    (9, "http://e.example/", LONG_TEXT),
    (9, "http://e.example/", LONG_TEXT),
    (10, "http://f.example/", LONG_TEXT),
    (-1, "http://g.example/", "alone"),
]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def expected_records():
    original_ids = [3, None, 3, None, 7, None, None, 9, None]
    for (page_id, _, html), original_id in zip(PAGES, original_ids):
        record_type = "revisit" if original_id else "response"
        yield page_id, len((html or "").encode()), digest(
            html
        ), record_type, original_id


def test_query_handles_edge_case_rows(spark, tmp_path):
    result_df = queries.warc_round_trip(
        spark, write_tables(tmp_path, True, pages=PAGES)
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(expected_records())


def test_query_without_broadcasts(cluster, nothing_fits, tmp_path):
    result_df = queries.warc_round_trip(cluster, write_tables(tmp_path, pages=PAGES))
    assert Counter(map(tuple, result_df.collect())) == Counter(expected_records())


def test_chunks_round_trip_with_bounded_size_and_running_digests(spark, tmp_path):
    original_dir = f"{tmp_path}/first try"
    rewritten_dir = f"{tmp_path}/second"
    warc.write_pages(
        make_dataframe(spark, PAGES, "pages"),
        original_dir,
        min_revisit_bytes=99,
        chunk_bytes=999,
    )
    chunks_df = warc.read_chunks(spark, original_dir, chunk_bytes=4096)
    assert {
        row.page_id for row in chunks_df.filter("record_type = 'revisit'").collect()
    } == {10}

    warc.write_chunks(chunks_df.repartition(5), rewritten_dir)
    running_hash = hashlib.sha1()
    rewritten_chunks = (
        warc.read_chunks(spark, rewritten_dir, chunk_bytes=5000)
        .filter("page_id = 9")
        .collect()
    )
    for chunk_no, row in enumerate(rewritten_chunks):
        running_hash.update(row.data)
        assert row.chunk_no == chunk_no and len(row.data) <= 5000
        assert row.running_digest == base64.b32encode(running_hash.digest()).decode()
    assert b"".join(row.data for row in rewritten_chunks) == LONG_TEXT.encode()

    with pytest.raises(Exception, match="lacks its chunk 2"):
        warc.write_chunks(chunks_df.filter(col("chunk_no") != 2), f"{tmp_path}/third")


def test_files_are_standard_warc_and_roll_over_at_size_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "FILE_BYTES", 1)
    pages_df = make_dataframe(
        spark, [(1, "http://a.example/", "<p>hi"), (2, None, "<p>hi")], "pages"
    )
    manifest = (
        warc.write_pages(pages_df.coalesce(1), f"{tmp_path}/out")
        .orderBy("file")
        .collect()
    )
    files = [tmp_path / "out" / entry.file for entry in manifest]
    response, revisit = (gzip.decompress(file.read_bytes()) for file in files)
    header, _, block = response.partition(b"\r\n\r\n")
    assert header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        b"\r\n\r\n<p>hi\r\n\r\n"
    )
    assert b"WARC-Refers-To: " + header.split()[4] in revisit and b"<p>" not in revisit


def test_reads_third_party_archives_and_detects_corruption(spark, tmp_path):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Payload-Digest: sha1:{digest('abc')}\r\n"
    record = f"{header}Note: folded\r\n  line\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n".encode()
    (tmp_path / "a b.warc").write_bytes(record * 2)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(record))
    rows = warc.read_chunks(spark, str(tmp_path)).collect()
    assert [(row.record_type, row.data) for row in rows] == [("resource", b"abc")] * 3

    for corrupted, expected_error in (
        (record[:-5], "cut off"),
        (record.replace(b"bc", b"cb"), "digest"),
    ):
        (tmp_path / "a b.warc").write_bytes(corrupted)
        with pytest.raises(PythonException, match=expected_error):
            warc.read_chunks(spark, str(tmp_path)).collect()

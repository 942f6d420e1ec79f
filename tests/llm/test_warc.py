"""Test WARC round trips, deterministic output and failure handling on synthetic pages."""

import gzip
import hashlib
import re

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tests.llm.corpus import SCHEMAS, edge_case_texts, generate_text
from tests.support import assert_matches_sql, assert_rows_equal, make_df
from tillwash.llm import queries
from tillwash.llm.warc import (
    ArchiveLayout,
    list_archive_files,
    read_archive,
    restore_payloads,
    write_archive,
)
from tillwash.sources import storage

PAGE_SCHEMA = SCHEMAS["pages"]
SMALL_LAYOUT = ArchiveLayout(min_shards=3, file_bytes=4_000)
SAMPLE_PAGES = [
    (n, f"http://a.example/{n}", generate_text(60, n if n % 3 else 0))
    for n in range(-30, 60)
]


def read_warc_files(folder) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def header_values(name: str, records: bytes) -> list[str]:
    return [
        value.decode() for value in re.findall(rf"\r\n{name}: (.*)\r".encode(), records)
    ]


def test_edge_case_pages_round_trip(spark, either_join, tmp_path):
    embedded_record = "WARC/1.1\r\nContent-Length: 1\r\n\r\n"
    rows = [
        (n, f"http://a.example/{n}", html) for n, html in enumerate(edge_case_texts())
    ]
    rows += [rows[7], rows[8], (None, None, rows[7][2]), (None, None, embedded_record)]
    pages = make_df(spark, rows, PAGE_SCHEMA).withColumns(
        {name: lit("clash") for name in ("payload", "digest", "shard", "original")}
    )
    folder = str(tmp_path / "with space and 100%")
    write_archive(pages, folder, SMALL_LAYOUT)
    records = read_archive(spark, folder)
    assert_rows_equal(
        restore_payloads(records).select("page_id", "url", "payload"),
        [(page_id, url, (html or "").encode()) for page_id, url, html in rows],
    )
    revisits = records.filter("record_type = 'revisit'").select(
        "page_id", "refers_to", "payload"
    )
    assert_rows_equal(revisits, [(8, 7, None), (8, 7, None), (None, 7, None)])


def test_revisits_start_at_100_bytes_and_url_encoding_prevents_header_injection(
    spark, tmp_path
):
    rows = [(2, "u", "é" * 50), (1, "a b\r\nPage-ID: 9", "é" * 50), (3, "", "x" * 99)]
    write_archive(
        make_df(spark, [*rows, (4, "é", "x" * 99)], PAGE_SCHEMA),
        str(tmp_path),
        SMALL_LAYOUT,
    )
    assert_rows_equal(
        read_archive(spark, str(tmp_path)).drop(
            "payload", "payload_digest", "file_name"
        ),
        [
            (1, "a%20b%0D%0APage-ID:%209", "response", None, 100),
            (2, "u", "revisit", 1, 100),
            (3, None, "response", None, 99),
            (4, "%C3%A9", "response", None, 99),
        ],
    )


def test_files_are_sorted_size_limited_listed_and_deterministic(spark, tmp_path):
    write_archive(
        make_df(spark, SAMPLE_PAGES + SAMPLE_PAGES[:2], PAGE_SCHEMA),
        str(tmp_path / "one"),
        SMALL_LAYOUT,
    )
    shuffled = make_df(
        spark, SAMPLE_PAGES[:2] + SAMPLE_PAGES[::-1], PAGE_SCHEMA
    ).repartition(5)
    write_archive(shuffled, str(tmp_path / "two"), SMALL_LAYOUT)
    files = read_warc_files(tmp_path / "one")
    assert files == read_warc_files(tmp_path / "two")
    assert len(files) > 6 and max(map(len, files.values())) <= SMALL_LAYOUT.file_bytes
    assert_rows_equal(
        list_archive_files(spark, str(tmp_path / "one")).select(
            "file_name", "file_bytes", "sha256"
        ),
        [
            (name, len(data), hashlib.sha256(data).hexdigest())
            for name, data in files.items()
        ],
    )
    records = gzip.decompress(b"".join(files.values()))
    page_ids = list(map(int, header_values("Page-ID", records)))
    record_ids = header_values("WARC-Record-ID", records)
    assert page_ids == sorted(row[0] for row in SAMPLE_PAGES + SAMPLE_PAGES[:2])
    assert len(set(record_ids)) == len(page_ids) + len(files)
    assert set() < set(header_values("WARC-Refers-To", records)) < set(record_ids)


@pytest.mark.parametrize("page_id", [None, 7])
def test_pages_with_same_id_are_distributed_across_shards(spark, tmp_path, page_id):
    rows = [
        (page_id, f"http://a.example/{n}", generate_text(20, n % 2 * n))
        for n in range(600)
    ]
    write_archive(
        make_df(spark, rows, PAGE_SCHEMA), str(tmp_path), ArchiveLayout(min_shards=10)
    )
    archive_files = list_archive_files(spark, str(tmp_path)).collect()
    assert max(file["pages"] for file in archive_files) < len(rows) / 4
    records = gzip.decompress(b"".join(read_warc_files(tmp_path).values()))
    assert len(set(header_values("WARC-Record-ID", records))) == len(rows) + len(
        archive_files
    )
    assert sorted(header_values("WARC-Target-URI", records)) == sorted(
        row[1] for row in rows
    )


def test_archive_is_visible_only_after_commit(spark, tmp_path, monkeypatch):
    def fail_commit(*_):
        raise OSError("made-up outage")

    pages = make_df(spark, SAMPLE_PAGES, PAGE_SCHEMA)
    folder = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(storage, "create_json", fail_commit)
        write_archive(pages, folder, SMALL_LAYOUT)
    with pytest.raises(FileNotFoundError):
        read_archive(spark, folder)
    write_archive(pages.filter("page_id < 0"), folder, SMALL_LAYOUT)
    assert read_archive(spark, folder).count() == 30
    with pytest.raises(FileExistsError):
        write_archive(pages, folder, SMALL_LAYOUT)


def test_read_detects_corruption(spark, tmp_path):
    write_archive(make_df(spark, [(1, "u", "sound text")], PAGE_SCHEMA), str(tmp_path))
    ((name, data),) = read_warc_files(tmp_path).items()
    # Simulate corruption by altering a payload, then by truncating the file to zero bytes.
    altered = gzip.compress(gzip.decompress(data).replace(b"sound", b"wrong"))
    for corrupted, expected_error in [(altered, "is damaged"), (b"", "not the file")]:
        (tmp_path / name).write_bytes(corrupted)
        with pytest.raises(PythonException, match=expected_error):
            read_archive(spark, str(tmp_path)).collect()


def test_empty_archive_round_trip(spark, tmp_path):
    write_archive(make_df(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).collect() == []


def test_archived_pages_query_matches_sql(spark, medium_dir):
    result = queries.archived_pages(spark, medium_dir)
    assert_matches_sql(result, queries.ARCHIVED_PAGES_SQL, medium_dir)

import gzip
import hashlib
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    settings,
    table,
    to_tuples,
)
from tocsin.llm import archives

PAGE_SCHEMA = "page_id bigint, url string, html string"
SHARED = "é" * 50
SMALL = "x" * 99
LONG = generate_text(1, 500_000)
# Synthetic test data: a payload and a URL that mimic archive structure.
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\nPK\x05\x06\x00"
PAGES = [
    (7, "https://a.example/7", SHARED),
    (3, "https://a.example/3", SHARED),
    (3, "https://a.example/3", SHARED),
    (None, "https://a.example/none", SHARED),
    (4, "https://a.example/a b\r\nWARC-Type: revisit", SMALL),
    (5, None, SMALL),
    (6, "https://a.example/{6}", None),
    (8, "https://a.example/8", ""),
    (9, "https://a.example/9", WARC_LIKE_PAYLOAD),
    (10, "https://a.example/10", LONG),
    (11, "!odd", "a"),
]


@pytest.fixture(scope="module")
def packages(spark, tmp_path_factory):
    pages = with_conflicting_columns(table(spark, PAGES, PAGE_SCHEMA)).repartition(2)
    return archives.write_packages(
        pages, str(tmp_path_factory.mktemp("packages") / "with space")
    )


def test_pages_round_trip_with_duplicate_payloads_as_revisits(packages):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        is_revisit = page_id in (7, None)
        record_fields = (
            ("revisit", 3, None) if is_revisit else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    assert_same_rows(archives.read_pages(packages).drop("url"), expected)


def test_shuffle_join_matches_broadcast_join(spark, packages, store_dir, monkeypatch):
    expected = to_tuples(archives.read_pages(packages))
    monkeypatch.setattr(archives, "BROADCAST_ROWS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled = archives.write_packages(table(spark, PAGES, PAGE_SCHEMA), store_dir)
        assert_same_rows(archives.read_pages(shuffled), expected)


def test_packages_are_valid_zip_files_with_stored_archives(packages):
    record_count = 0
    for (path,) in to_tuples(packages):
        with zipfile.ZipFile(path.removeprefix("file:")) as package:
            assert package.testzip() is None
            for member in package.infolist():
                if member.filename.endswith(".warc.gz"):
                    assert member.compress_type == zipfile.ZIP_STORED
                    record_count += gzip.decompress(package.read(member)).count(
                        b"WARC-Record-ID"
                    )
    assert record_count == len(PAGES)


def test_filtered_index_reads_only_matching_records(packages):
    filtered_index = archives.read_index(packages).filter(col("url").endswith("/9"))
    assert to_tuples(archives.read_records(filtered_index).select("payload")) == [
        (WARC_LIKE_PAYLOAD.encode(),)
    ]


def write_third_party_package(path, archive_compression=zipfile.ZIP_STORED):
    """Write a package as another tool might: an uncompressed WARC and a gzipped index with a header and string offsets."""
    records = [
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\n%b\r\n\r\n" % text
        for text in (b"one", b"two")
    ]
    entries = [
        {
            "filename": "a.warc",
            "offset": str(n * len(records[0])),
            "length": len(records[n]),
        }
        for n in (0, 1)
    ]
    lines = [
        '!meta 0 {"format": "cdxj"}\n',
        *(f"example)/ 2020 {json.dumps(entry)}\n" for entry in entries),
    ]
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("pages/é.jsonl", "padding" * 50, zipfile.ZIP_DEFLATED)
        package.writestr("archive/a.warc", b"".join(records), archive_compression)
        package.writestr(
            "indexes/index.cdx.gz",
            b"".join(gzip.compress(line.encode()) for line in lines),
        )
    return str(path)


@pytest.mark.parametrize(
    "limit",
    [zipfile.ZIP64_LIMIT, 150, 0],
    ids=["plain", "some fields wide", "all fields wide"],
)
def test_locates_members_in_zip_and_zip64_directories(tmp_path, monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    path = write_third_party_package(tmp_path / "foreign.wacz")
    with zipfile.ZipFile(path) as package, archives.open_package(path) as file:
        assert (b"PK\x06\x06" in file.read_at(file.size(), 0)) == (limit < 1000)
        actual = {
            name: file.read_at(size, start)
            for name, _, start, size in archives.iter_zip_members(file)
        }
        assert list(map(len, actual.values())) == [
            member.compress_size for member in package.infolist()
        ]
        assert list(actual) == package.namelist() and all(
            actual[name] == package.read(name) for name in list(actual)[1:]
        )


def test_ignores_end_record_signature_in_zip_comment(tmp_path):
    path = write_third_party_package(tmp_path / "foreign.wacz")
    with zipfile.ZipFile(path, "a") as package:
        package.comment = b"PK\x05\x06" + bytes(40)
    with archives.open_package(path) as file:
        assert len(list(archives.iter_zip_members(file))) == 3


@pytest.mark.parametrize("kept_bytes", [0, 10, 300])
def test_truncated_package_raises(tmp_path, kept_bytes):
    write_third_party_package(tmp_path / "foreign.wacz")
    with pytest.raises(ValueError, match="no ZIP directory"):
        list(
            archives.iter_zip_members(
                pa.BufferReader((tmp_path / "foreign.wacz").read_bytes()[:kept_bytes])
            )
        )


def test_reads_third_party_packages_unless_archive_is_deflated(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 0)
    stored = table(
        spark,
        [(write_third_party_package(tmp_path / "stored.wacz"),)] * 2 + [(None,)],
        "package string",
    )
    assert_same_rows(
        archives.read_records(archives.read_index(stored)).select("payload"),
        [(b"one",), (b"two",)],
    )
    deflated = table(
        spark,
        [
            (
                write_third_party_package(
                    tmp_path / "deflated.wacz", zipfile.ZIP_DEFLATED
                ),
            )
        ],
        "package string",
    )
    with pytest.raises(PySparkException, match="No stored archive"):
        archives.read_index(deflated).collect()


def test_empty_input_writes_no_records_and_existing_output_dir_raises(spark, store_dir):
    assert (
        archives.read_pages(
            archives.write_packages(table(spark, [], PAGE_SCHEMA), store_dir)
        ).count()
        == 0
    )
    with pytest.raises(AnalysisException, match="already exists"):
        archives.write_packages(table(spark, [], PAGE_SCHEMA), store_dir)


def test_archive_pages_matches_reference_sql(spark, sample):
    assert_matches_sql(
        archives.archive_pages(spark, sample), sample, archives.PAGE_ARCHIVE_SQL
    )

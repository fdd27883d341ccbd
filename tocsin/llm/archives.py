"""Read and write web pages as ZIP packages of WARC records, using the WACZ layout::

    package.wacz
        archive/data-00000.warc.gz    stored without ZIP compression; each record is a separate gzip member
        indexes/index-00000.cdxj      one line per record, with its offset and length in that archive
        datapackage.json

Packages are read without extraction. The ZIP central directory locates the members, the indexes locate the records
within them, and tasks fetch those byte ranges. This lets many tasks read one large package in parallel, and
filtering the index avoids unnecessary I/O. Packages can be stored on any file system that ``pyarrow.fs`` supports.
"""

import gzip
import hashlib
import json
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from struct import calcsize, unpack_from
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    format_string,
    from_json,
    inline,
    lit,
    raise_error,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    substring_index,
    when,
)

from tocsin.llm.groups import BROADCAST_ROWS, salted_join_totals
from tocsin.sources import store

MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)
URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
# An index line consists of a search key, a capture timestamp and a JSON object.
INDEX_LINE_PATTERN = r"^\S+ \d{4,} (\{.*)"

STRIPE_BYTES = 1 << 20
MAX_GAP_BYTES = 1 << 16
BATCH_BYTES = 8 << 20

# Struct layouts from the ZIP specification (APPNOTE); unused fields are skipped as padding.
END_OF_DIRECTORY = "<4s8xLLH"
ZIP64_LOCATOR = "<4s4xQ4x"
ZIP64_END_OF_DIRECTORY = "<4s36xQQ"
DIRECTORY_ENTRY = "<4s4xHH8xLLHHH8xL"
LOCAL_HEADER = "<4s22xHH"
ZIP64_FIELD = 1
IN_ZIP64_FIELD = 0xFFFFFFFF
MAX_COMMENT_BYTES = 0xFFFF
ENCRYPTED, UTF8_NAME = 0x001, 0x800


def resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and path. Spark URIs are unescaped and use s3a for S3."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path.replace("s3a://", "s3://"), "/:@")
    )


# Writing


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Compute each page's ``payload`` and ``digest``, and link duplicate payloads to their ``original`` page."""
    payload = coalesce("html", lit("")).cast("binary")
    records = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    digests = (
        records.where(F.length("payload") >= MIN_REVISIT_BYTES)
        .drop("payload")
        .checkpoint()
    )

    page = when(col("page_id").isNotNull(), struct("page_id", "url"))
    originals = digests.groupBy("digest").agg(
        F.min(page).alias("original"), count("*").alias("n_rows")
    )
    revisits = (
        salted_join_totals(
            digests, originals, ["digest"], by="page_id", wanted=col("n_rows") > 1
        )
        .where(~col("page_id").eqNullSafe(col("original.page_id")))
        .select(struct("page_id", "digest").alias("key"), "original")
        .distinct()
        .checkpoint()
    )
    if revisits.count() <= BROADCAST_ROWS // 10:
        revisits = broadcast(revisits)
    return (
        records.withColumn("key", struct("page_id", "digest"))
        .join(revisits, "key", "left")
        .drop("key")
    )


def build_warc_record(page: dict, captured_at: datetime) -> bytes:
    """Build a WARC response record or, for a duplicate, a revisit record with HTTP headers but no payload."""
    original = page["original"]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d\r\n\r\n%b" % (
        len(page["payload"]),
        b"" if original else page["payload"],
    )

    def make_record_id(page_id: int | None) -> str:
        return "<" + uuid5(NAMESPACE_URL, f"{page_id}/{page['digest']}").urn + ">"

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = make_record_id(original["page_id"])
        headers["WARC-Refers-To-Target-URI"] = quote(
            original["url"] or "about:blank", URL_SAFE_CHARS
        )
        headers["WARC-Refers-To-Page-ID"] = original["page_id"]
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (fields.encode(), block)


def build_archive_members(
    pages: pa.RecordBatch, number: int, captured_at: datetime
) -> dict[str, bytes]:
    """Build one WARC archive and its CDXJ index, keyed by ZIP member name."""
    name = f"data-{number:05d}.warc.gz"
    archive = bytearray()
    index = []
    for page in pages.to_pylist():
        url = quote(page["url"] or "about:blank", URL_SAFE_CHARS)
        record = gzip.compress(
            build_warc_record(page | {"url": url}, captured_at),
            compresslevel=3,
            mtime=0,
        )
        entry = {
            "url": url,
            "mime": "warc/revisit" if page["original"] else "text/html",
            "digest": f"sha256:{page['digest']}",
            "filename": name,
            "offset": len(archive),
            "length": len(record),
        }
        index.append(f"{url.lower()} {captured_at:%Y%m%d%H%M%S} {json.dumps(entry)}\n")
        archive += record
    return {
        f"archive/{name}": archive,
        f"indexes/index-{number:05d}.cdxj": "".join(sorted(index)).encode(),
    }


def write_packages(
    pages: DataFrame, folder: str, captured_at: datetime = UNKNOWN_CAPTURE_TIME
) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) and return the path of each ``package``.

    Payloads of at least 100 bytes are deduplicated: the page with the smallest id gets a response record and the
    others get revisit records. Null html becomes an empty payload and a null url becomes about:blank. A page with
    a null id is never a revisit target, and duplicate rows produce identical records. Other columns are ignored,
    and empty input produces no packages.

    Each task attempt writes to a unique file name. The manifest table ``folder``/packages lists only successful
    attempts, so orphaned files from a lost executor are never read. The write fails if that table already exists.
    Large pages are never truncated or split across records.
    """
    spark = pages.sparkSession
    store.ensure_checkpoint_dir(spark)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    folder = (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )
    captured_at = captured_at.astimezone(UTC)

    def write_package(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_system, directory = resolve_path(folder)
        file_system.create_dir(directory)
        name, resources = f"{uuid4().hex}.wacz", []
        with file_system.open_output_stream(
            f"{directory}/{name}"
        ) as stream, zipfile.ZipFile(stream, "w") as package:
            for number, batch in enumerate(chain([first_batch], batches)):
                for member, content in build_archive_members(
                    batch, number, captured_at
                ).items():
                    method = (
                        zipfile.ZIP_STORED
                        if member.startswith("archive/")
                        else zipfile.ZIP_DEFLATED
                    )
                    package.writestr(member, content, method)
                    resource = {
                        "name": member.partition("/")[2],
                        "path": member,
                        "bytes": len(content),
                    }
                    resources.append(
                        resource
                        | {"hash": f"sha256:{hashlib.sha256(content).hexdigest()}"}
                    )
            package.writestr(
                "datapackage.json",
                json.dumps({"profile": "data-package", "resources": resources}),
            )
        yield pa.record_batch({"package": [f"{folder}/{name}"]})

    mark_revisits(pages).mapInArrow(write_package, "package string").write.parquet(
        f"{folder}/packages"
    )
    return spark.read.schema("package string").parquet(f"{folder}/packages")


# Reading


def open_package(package: str) -> pa.NativeFile:
    file_system, path = resolve_path(package)
    return file_system.open_input_file(path)


def read_struct(
    file: pa.NativeFile, position: int, layout: str, signature: bytes
) -> tuple:
    data = file.read_at(calcsize(layout), position)
    if len(data) < calcsize(layout) or not data.startswith(signature):
        raise ValueError(f"the ZIP structure at byte {position} is damaged")
    return unpack_from(layout, data)[1:]


def read_central_directory(file: pa.NativeFile) -> bytes:
    """Read the central directory, locating it from the end record or, if present, the ZIP64 end record."""
    tail_start = max(
        0,
        file.size()
        - calcsize(ZIP64_LOCATOR)
        - calcsize(END_OF_DIRECTORY)
        - MAX_COMMENT_BYTES,
    )
    tail = file.read_at(file.size() - tail_start, tail_start)

    # The signature may also occur in the ZIP comment. The valid record is the one whose comment ends at EOF.
    end = max(0, len(tail) - calcsize(END_OF_DIRECTORY) + 4)
    while (end := tail.rfind(b"PK\x05\x06", 0, end)) >= 0:
        _, size, position, comment_bytes = unpack_from(END_OF_DIRECTORY, tail, end)
        if end + calcsize(END_OF_DIRECTORY) + comment_bytes == len(tail):
            break
    else:
        raise ValueError("there is no ZIP directory")

    if end >= calcsize(ZIP64_LOCATOR):
        signature, zip64_end = unpack_from(
            ZIP64_LOCATOR, tail, end - calcsize(ZIP64_LOCATOR)
        )
        if signature == b"PK\x06\x07":
            size, position = read_struct(
                file, zip64_end, ZIP64_END_OF_DIRECTORY, b"PK\x06\x06"
            )
    return file.read_at(size, position)


def iter_zip_members(file: pa.NativeFile) -> Iterator[tuple[str, int, int, int]]:
    """Yield each ZIP member's name, compression method, data offset and compressed size."""
    directory = pa.BufferReader(read_central_directory(file))
    offset = 0
    while offset < directory.size():
        entry = read_struct(directory, offset, DIRECTORY_ENTRY, b"PK\x01\x02")
        (
            flags,
            method,
            size,
            uncompressed_size,
            name_bytes,
            extra_bytes,
            comment_bytes,
            header_offset,
        ) = entry
        directory.seek(offset + calcsize(DIRECTORY_ENTRY))
        name = directory.read(name_bytes).decode(
            "utf-8" if flags & UTF8_NAME else "cp437"
        )
        extra = directory.read(extra_bytes)
        offset = directory.tell() + comment_bytes
        if flags & ENCRYPTED:
            raise ValueError(f"{name} is encrypted")

        # Of the two sizes and the header offset, the ZIP64 extra field stores only those that overflow 32 bits.
        while len(extra) >= 4:
            field_id, field_bytes = unpack_from("<HH", extra)
            if field_id == ZIP64_FIELD:
                zip64_values = iter(unpack_from(f"<{field_bytes // 8}Q", extra, 4))
                _, size, header_offset = [
                    next(zip64_values) if n == IN_ZIP64_FIELD else n
                    for n in (uncompressed_size, size, header_offset)
                ]
            extra = extra[4 + field_bytes :]

        # The local header has its own name and extra fields, which may differ from the central directory's.
        local_bytes = calcsize(LOCAL_HEADER) + sum(
            read_struct(file, header_offset, LOCAL_HEADER, b"PK\x03\x04")
        )
        yield name, method, header_offset + local_bytes, size


def list_members(packages: DataFrame) -> DataFrame:
    """List the members of each ``package`` with their byte ranges.

    Null and duplicate paths are skipped. A corrupt file raises an error.
    """

    def read_directories(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for package in chain.from_iterable(batch["package"] for batch in batches):
            with open_package(package) as file:
                try:
                    members = [(package, *member) for member in iter_zip_members(file)]
                except ValueError as error:
                    raise ValueError(f"Cannot read {package}: {error}.") from error
            yield pd.DataFrame(
                members,
                columns=["package", "member", "method", "member_start", "member_bytes"],
            )

    num_partitions = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paths = (
        packages.select("package")
        .dropna()
        .repartition(num_partitions, "package")
        .distinct()
    )
    schema = "package string, member string, method int, member_start bigint, member_bytes bigint"
    return paths.mapInPandas(read_directories, schema)


def index_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the lines of index members, one stripe at a time. An index may be ZIP-deflated, gzipped, or both."""

    def inflate(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(window_bits)
        for chunk in chunks:
            while chunk:
                yield decompressor.decompress(chunk)
                chunk = decompressor.unused_data
                if decompressor.eof:
                    decompressor = zlib.decompressobj(window_bits)

    for index in chain.from_iterable(batch.itertuples() for batch in batches):
        with open_package(index.package) as file:
            start, end = index.member_start, index.member_start + index.member_bytes
            chunks = (
                file.read_at(min(STRIPE_BYTES, end - pos), pos)
                for pos in range(start, end, STRIPE_BYTES)
            )
            if index.method != zipfile.ZIP_STORED:
                chunks = inflate(chunks, -zlib.MAX_WBITS)
            if index.member.endswith(".gz"):
                chunks = inflate(chunks, 16 + zlib.MAX_WBITS)
            partial_line = b""
            for chunk in chain(chunks, [b"\n"]):
                *lines, partial_line = (partial_line + chunk).split(b"\n")
                yield pd.DataFrame(
                    {"package": index.package, "line": pd.Series(lines, dtype=object)}
                )


def read_index(packages: DataFrame) -> DataFrame:
    """Return each indexed record's ``url``, ``mime``, ``digest``, and its ``position`` and ``length`` in ``package``.

    Lines that do not match ``INDEX_LINE_PATTERN`` are treated as headers and skipped. An entry whose byte range is not
    within a ``ZIP_STORED`` archive of its package raises an error, because its record cannot be read.
    """
    spark = packages.sparkSession
    store.ensure_checkpoint_dir(spark)
    members = list_members(packages).checkpoint()
    indexes = members.where(col("member").rlike(r"\.cdxj?(\.gz)?$"))
    archives = members.where(
        col("member").rlike(r"\.warc(\.gz)?$") & (col("method") == zipfile.ZIP_STORED)
    )
    archives = archives.withColumn("filename", substring_index("member", "/", -1))
    if archives.count() <= BROADCAST_ROWS // 10:
        archives = broadcast(archives)

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = indexes.repartition(num_partitions, "package", "member").mapInPandas(
        index_lines, "package string, line binary"
    )
    entry_schema = "url string, mime string, digest string, filename string, offset string, length string"
    entries = (
        lines.select(
            "package",
            regexp_extract(col("line").cast("string"), INDEX_LINE_PATTERN, 1).alias(
                "json"
            ),
        )
        .where(col("json") != "")
        .select("package", inline(array(from_json("json", entry_schema))))
        .withColumn("filename", substring_index("filename", "/", -1))
        .join(archives, ["package", "filename"], "left")
    )
    offset = col("offset").try_cast("bigint")
    length = col("length").try_cast("bigint")
    in_bounds = (offset >= 0) & (length > 0) & (offset + length <= col("member_bytes"))
    error_message = format_string(
        "No stored archive of %s holds the record of %s.", "package", "url"
    )
    position = when(in_bounds, col("member_start") + offset).otherwise(
        raise_error(error_message)
    )
    return entries.select(
        "package",
        position.alias("position"),
        length.alias("length"),
        "url",
        "mime",
        "digest",
    )


def fetch_ranges(file: pa.NativeFile, ranges: list[dict]) -> Iterator[bytes]:
    """Yield the contents of sorted byte ranges, coalescing nearby ranges into a single read."""
    range_groups = []
    for byte_range in ranges:
        start, end = (
            byte_range["position"],
            byte_range["position"] + byte_range["length"],
        )
        if not range_groups or start > range_groups[-1][-1][1] + MAX_GAP_BYTES:
            range_groups.append([])
        range_groups[-1].append((start, end))
    for group in range_groups:
        group_start = group[0][0]
        data = file.read_at(max(end for _, end in group) - group_start, group_start)
        yield from (
            data[start - group_start : end - group_start] for start, end in group
        )


def parse_record(data: bytes) -> dict:
    """Parse a record into its WARC headers, HTTP headers and raw payload. Header names are lowercased."""

    def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
        head, _, body = message.partition(b"\r\n\r\n")
        fields = (
            line.partition(":")
            for line in head.decode(errors="replace").split("\r\n")[1:]
        )
        return {name.lower(): value.strip() for name, _, value in fields}, body

    record = gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data
    headers, rest = split_message(record)
    if not record.startswith(b"WARC/") or not 0 <= int(
        headers.get("content-length", -1)
    ) <= len(rest):
        raise ValueError("An index entry does not point at a whole WARC record.")
    block = rest[: int(headers["content-length"])]
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = split_message(block) if is_http else ({}, block)
    return {"headers": headers, "http_headers": http_headers, "payload": payload}


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the ``headers``, ``http_headers`` and ``payload`` of the records referenced by ``read_index`` rows."""

    def read_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        headers_type = pa.map_(pa.string(), pa.string())
        schema = pa.schema(
            {
                "headers": headers_type,
                "http_headers": headers_type,
                "payload": pa.binary(),
            }
        )
        for stripe in chain.from_iterable(batch.to_struct_array() for batch in batches):
            records, buffered_bytes = [], 0
            with open_package(stripe["package"].as_py()) as file:
                for data in fetch_ranges(file, stripe["ranges"].as_py()):
                    if buffered_bytes > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
                    records.append(parse_record(data))
                    buffered_bytes += len(records[-1]["payload"])
            yield pa.RecordBatch.from_pylist(records, schema)

    # Set the partition count explicitly: Spark would size it from the index, which is tiny relative to the data read.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        index.select(
            "package",
            "position",
            "length",
            floor(col("position") / STRIPE_BYTES).alias("stripe"),
        )
        .repartition(num_partitions, "package", "stripe")
        .groupBy("package", "stripe")
        .agg(sort_array(collect_set(struct("position", "length"))).alias("ranges"))
        .mapInArrow(
            read_stripes,
            "headers map<string,string>, http_headers map<string,string>, payload binary",
        )
    )


def read_pages(packages: DataFrame) -> DataFrame:
    """Read the pages written by ``write_packages``, with the size and SHA-256 of each full payload.

    For response records, these are computed from ``payload``. Revisit records have no payload, so the values come
    from their headers.
    """
    headers = col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    declared_bytes = col("http_headers")["content-length"].try_cast("bigint")
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return read_records(read_index(packages)).select(
        headers["warc-page-id"].try_cast("bigint").alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha2("payload", 256))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["warc-refers-to-page-id"].try_cast("bigint").alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive all pages to ``folder`` (a scratch directory by default) and read back their record metadata."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    packages = write_packages(pages, folder or store.create_scratch_dir(spark))
    return read_pages(packages).drop("url", "payload")


PAGE_ARCHIVE_SQL = f"""
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referred AS (
    SELECT *, CASE WHEN payload_bytes >= {MIN_REVISIT_BYTES}
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referred
"""

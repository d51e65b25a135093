"""Web pages in WARC records, kept in ZIP packages whose records are read in place.

A package holds ``archive/data.warc.gz``, with one gzip member per record, and
``indexes/index.cdxj``, which tells where each record lies.  Both are stored without
further compression, so any record can be read by its range of bytes, without
unpacking the package.
"""

from __future__ import annotations

import base64
import datetime as _dt
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.session import shared_root, workspace
from cardlens.sources import read_table
from cardlens.sources.files import file_system, full_path

#: Bytes of records after which a task starts a new package, bytes that are read at once, and such reads per task on large inputs.
PACKAGE, BLOCK, READS = 1 << 26, 1 << 22, 32
#: Payloads shorter than this are always stored, as a reference to another record saves nothing.
LEAST_SHARED = 1000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_bytes bigint, payload_digest string, payload binary"
)
ReadAt = Callable[[int, int], bytes]


# --- writing -----------------------------------------------------------------

def warc_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One compressed record: the payload behind its HTTP header or, if it revisits another record, the header alone."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=';/?:@&=+$,#%[]!~*()' + chr(39))}")
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {REVISIT}"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def page_id_urn(page_id: Column) -> Column:
    """The record id of a page; pages without an id get none of their own."""
    return F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")))


def write_archives(pages: DataFrame, folder: str, package_bytes: int = PACKAGE) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to packages in ``folder``; their paths.

    Null html is an empty payload.  Of pages with equal payloads of LEAST_SHARED bytes or
    more, the one with the greatest id is stored and the others refer to it.  The
    result lists the packages of finished tasks only, so a task that ran twice counts once.
    """
    spark = pages.sparkSession
    folder = full_path(spark, folder)
    date = _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    digest = F.sha1(F.col("html").cast("binary")).alias("digest")
    shared = (
        rows.where(F.octet_length("html") >= LEAST_SHARED)
        .groupBy(digest)
        .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    shared.write.parquet(f"{folder}/shared")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("stored_id")), page_id_urn(F.col("stored_id"))).alias("refers_to")
    found = rows.select("*", digest).join(spark.read.schema("digest string, stored_id bigint").parquet(f"{folder}/shared"), "digest", "left")
    ready = found.select(page_id_urn(F.col("page_id")).alias("record_id"), "url", "html", F.when(F.col("stored_id").isNotNull(), refers_to).alias("refers_to"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, path = file_system(folder)
        fs.create_dir(f"{path}/packages", recursive=True)
        records = (r for pdf in batches for r in pdf.itertuples(index=False))
        record = next(records, None)
        while record is not None:
            name, at, index = f"packages/{uuid.uuid4().hex}.zip", 0, []
            with fs.open_output_stream(f"{path}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open("archive/data.warc.gz", "w", force_zip64=True) as member:
                    while record is not None and at < package_bytes:
                        data = warc_record(record.record_id, record.url, record.html.encode("utf-8", "surrogatepass"), record.refers_to, date)
                        member.write(data)
                        entry = {"url": record.url, "filename": "data.warc.gz", "offset": str(at), "length": str(len(data))}
                        index.append(f"{record.record_id} {date[:19].translate({45: None, 58: None, 84: None})} {json.dumps(entry)}\n")
                        at += len(data)
                        record = next(records, None)
                package.writestr("indexes/index.cdxj", "".join(index))
            yield pd.DataFrame({"package": [f"{folder}/{name}"], "n_records": [len(index)]})

    ready.mapInPandas(run, "package string, n_records bigint").write.parquet(f"{folder}/written")
    return spark.read.schema("package string, n_records bigint").parquet(f"{folder}/written")


# --- reading -----------------------------------------------------------------

@dataclass(frozen=True)
class Member:
    """A file in a package: its name, whether it is only stored, and where its header and data lie."""

    name: str
    stored: bool
    header_at: int
    n_bytes: int


def _wide(extra: bytes, values: list[int]) -> list[int]:
    """``values`` with those that a ZIP64 field in ``extra`` replaces, which are all ones."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if v == 0xFFFFFFFF else v for v in values]
        at += 4 + size
    return values


def members(read_at: ReadAt, size: int) -> list[Member]:
    """The files that the central directory of a ZIP package of ``size`` bytes lists, also if it is a ZIP64 one."""
    tail_at = max(0, size - 65557)  # the directory's end record has 22 bytes and a comment of up to 65,535
    tail = read_at(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP package: it has no end record")
    count, n_bytes, at = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\6\7":
        wide_at = struct.unpack_from("<Q", tail, end - 12)[0]
        count, n_bytes, at = struct.unpack_from("<QQQ", read_at(wide_at, 56), 32)
    directory, found, place = read_at(at, n_bytes), [], 0
    for _ in range(count):
        if directory[place : place + 4] != b"PK\1\2":
            raise ValueError("damaged ZIP package: its directory ends early")
        method, packed, plain, name_n, extra_n, comment_n, header_at = struct.unpack_from("<10xH8xIIHHH8xI", directory, place)
        name = directory[place + 46 : place + 46 + name_n].decode("utf-8")
        extra = directory[place + 46 + name_n : place + 46 + name_n + extra_n]
        # A ZIP64 field holds, in this order, those of these values that are all ones.
        _, packed, header_at = _wide(extra, [plain, packed, header_at])
        found.append(Member(name, method == 0, header_at, packed))
        place += 46 + name_n + extra_n + comment_n
    return found


def data_start(read_at: ReadAt, member: Member) -> int:
    """Where a member's data begins: behind its own header, which may be longer than the directory's entry."""
    header = read_at(member.header_at, 30)
    if header[:4] != b"PK\3\4":
        raise ValueError(f"damaged ZIP package: {member.name} isn't where the directory says")
    return member.header_at + 30 + sum(struct.unpack_from("<HH", header, 26))


def record_ranges(read_at: ReadAt, size: int) -> list[tuple[int, int]]:
    """First byte and length of every record that the package's indexes name, in order and each once."""
    found, archives = set(), {}
    listed = members(read_at, size)
    for m in listed:
        if m.name.startswith("archive/") and m.n_bytes:
            if not m.stored:
                raise ValueError(f"{m.name} is compressed as a whole, so its records can't be read in place")
            archives[m.name.removeprefix("archive/")] = data_start(read_at, m)
    for m in listed:
        if m.name.startswith("indexes/") and m.name.endswith((".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")):
            text = read_at(data_start(read_at, m), m.n_bytes)
            text = text if m.stored else zlib.decompress(text, -15)
            for line in (gzip.decompress(text) if text[:2] == b"\x1f\x8b" else text).splitlines():
                if b"{" in line:
                    entry = json.loads(line[line.index(b"{") :])
                    found.add((archives[entry["filename"]] + int(entry["offset"]), int(entry["length"])))
    return sorted(found)


def parse_record(data: bytes) -> tuple:
    """The RECORDS columns of one compressed record; a payload that doesn't match its digest raises."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    if fields["WARC-Type"] == "revisit":
        lengths = [int(line[15:]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        n_bytes, payload = (lengths or [None])[0], None
    else:
        n_bytes = len(payload)
        if hashlib.sha1(payload).digest() != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    return bare("WARC-Record-ID"), fields["WARC-Type"], fields.get("WARC-Target-URI"), bare("WARC-Refers-To"), n_bytes, digest.hex(), payload


def read_archives(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """The records (RECORDS) of all packages that column ``package`` lists.

    Packages are split into blocks of about BLOCK bytes, which are then read in parallel,
    however large a package is.  ``payloads=False`` leaves ``payload`` null.  A revisit has the
    length and digest of the payload that it refers to, and null as its own.
    """

    def reader(path: str) -> tuple[ReadAt, int]:
        fs, place = file_system(path)
        source = fs.open_input_file(place)
        return (lambda at, n: source.read_at(n, at)), source.size()

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for pdf in batches for p in pdf["package"]):
            held: list[tuple[int, int]] = []
            for at, n in [*record_ranges(*reader(path)), (-1, 0)]:
                if held and (at != sum(held[-1]) or at - held[0][0] >= BLOCK):
                    yield pd.DataFrame({"package": [path], "start": [held[0][0]], "lengths": [[n for _, n in held]]})
                    held = []
                held.append((at, n))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in (b for pdf in batches for b in pdf.itertuples(index=False)):
            data = io.BytesIO(reader(block.package)[0](block.start, int(sum(block.lengths))))
            found = [parse_record(data.read(n)) for n in block.lengths]
            yield pd.DataFrame([r if payloads else (*r[:-1], None) for r in found], columns=names)

    names = [c.split()[0] for c in RECORDS.split(", ")]
    spark = packages.sparkSession
    shared_root(spark)
    listed = packages.select("package").mapInPandas(blocks, "package string, start bigint, lengths array<bigint>").checkpoint()
    # Rows here are small but stand for large reads, so their number decides how many tasks there are, not their size.
    n = listed.count()
    return listed.repartition(max(1, min(n, spark.sparkContext.defaultParallelism), n // READS)).mapInPandas(records, RECORDS)


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to packages in the shared folder and tell what their records say when read back."""
    written = write_archives(read_table(spark, tables, "pages"), workspace(spark, "archives"))
    page = lambda c: F.nullif(F.substring_index(c, ":", -1), F.lit("")).cast("bigint")
    return read_archives(written, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )

"""Web pages as WARC records inside ZIP packages, written and read in parallel.

A package holds two stored members: the records (archive/data.warc) and an index
with a line for each record (indexes/index.cdxj).  As nothing is compressed, a
reader finds a record's bytes from the package's directory and the index alone and
reads just that range.  Packages use ZIP64 fields, so that they may pass 4 GB.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfence.llm.tables import read_table
from skyfence.session import scratch_path

RECORDS, INDEX = "archive/data.warc", "indexes/index.cdxj"
DATE = "2026-01-01T00:00:00Z"
RECORD_COLUMNS = "record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_digest string, payload binary"
_LOCAL, _CENTRAL, _DESCRIPTOR, _END, _END64, _LOCATOR = b"PK\3\4", b"PK\1\2", b"PK\7\10", b"PK\5\6", b"PK\6\6", b"PK\6\7"
_BIG = 0xFFFFFFFF
#: Bytes read at once when records lie next to each other.
READ_BYTES = 8 << 20


def _record(record_id: str, url: str | None, payload: bytes, size: int, digest: str, refers_to: str | None) -> bytes:
    """One record: an HTTP response with its payload, or a revisit with the headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {DATE}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]' + chr(39))}")
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _local(name: str) -> bytes:
    """Header before a member whose size and checksum follow it."""
    return _LOCAL + struct.pack("<5H3I2H", 45, 8, 0, 0, 0x21, 0, _BIG, _BIG, len(name), 20) + name.encode() + struct.pack("<2H2Q", 1, 16, 0, 0)


def _directory(members: list[tuple[str, int, int, int]], start: int) -> bytes:
    """Central directory of (name, checksum, size, offset) and the end records; the comment is one line feed."""
    out = b"".join(
        _CENTRAL + struct.pack("<6H3I5H2I", 45, 45, 8, 0, 0, 0x21, crc, _BIG, _BIG, len(name), 28, 0, 0, 0, 0, _BIG) + name.encode() + struct.pack("<2H3Q", 1, 24, size, size, offset)
        for name, crc, size, offset in members)
    count = len(members)
    end64 = _END64 + struct.pack("<Q2H2I4Q", 44, 45, 45, 0, 0, count, count, len(out), start)
    locator = _LOCATOR + struct.pack("<IQI", 0, start + len(out), 1)
    return out + end64 + locator + _END + struct.pack("<4H2IH", 0, 0, 0xFFFF, 0xFFFF, _BIG, _BIG, 1) + b"\n"


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's package as pieces that end in a line feed, which the text writer adds."""
    at = start = len(_local(RECORDS))
    crc, index, first = 0, [], _local(RECORDS)
    out = lambda pieces: pa.RecordBatch.from_arrays([pa.array([p[:-1] for p in pieces], pa.binary())], ["piece"])
    for batch in batches:
        pieces = []
        for row in zip(*(batch.column(c).to_pylist() for c in ("record_id", "url", "payload", "size", "digest", "refers_to"))):
            record_id, url, payload, size, hex_digest, refers_to = row
            digest = base64.b32encode(bytes.fromhex(hex_digest)).decode()
            data = _record(record_id, url, payload, size, digest, refers_to)
            index.append(json.dumps({"id": record_id, "digest": f"sha1:{digest}", "offset": at - start, "length": len(data)}))
            pieces.append(first + data)
            first, at, crc = b"", at + len(data), zlib.crc32(data, crc)
            if len(pieces) == 1000:
                yield out(pieces)
                pieces = []
        yield out(pieces)
    if index:
        lines = "".join(f"{line}\n" for line in index).encode()
        ahead = _DESCRIPTOR + struct.pack("<IQQ", crc, at - start, at - start)
        header, here = _local(INDEX), at + len(ahead)
        yield out([ahead + header + lines])
        after = here + len(header) + len(lines)
        tail = _DESCRIPTOR + struct.pack("<IQQ", zlib.crc32(lines), len(lines), len(lines))
        members = [(RECORDS, crc, at - start, 0), (INDEX, zlib.crc32(lines), len(lines), here)]
        yield out([tail + _directory(members, after + len(tail))])


def write_packages(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write `pages` (page_id, url, html) as packages into the new folder `folder`, one for each partition.

    Of pages with equal payloads of `least_bytes` or more, that with the least page_id
    (null ids last; of repeated rows, one) is stored as a response and the others as
    revisits of it.  A null html is an empty payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.monotonically_increasing_id().alias("row")).withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    same_id = rows.where(F.col("size") >= least_bytes).groupBy("digest", "page_id").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("row"))
    first = F.min(F.struct(F.col("page_id").isNull().alias("unknown"), "page_id", "n", "row")).alias("first")
    groups = same_id.groupBy("digest").agg(first, F.sum("n").alias("total")).where("total > 1")
    # As a table, the groups have a known size: Spark sends them to all tasks if they are few, and moves the payloads only if not.
    place = scratch_path(pages.sparkSession, "payload-groups")
    groups.select("digest", F.col("first.page_id").alias("first_id"), F.col("first.row").alias("first_row"), F.col("first.n").alias("ties")).write.parquet(place)
    shared = pages.sparkSession.read.parquet(place)
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(c.cast("string"), F.lit("null")))
    stored = F.col("page_id").eqNullSafe(F.col("first_id")) & ((F.col("ties") == 1) | (F.col("row") == F.col("first_row")))
    records = rows.join(shared, "digest", "left").select(
        name(F.col("page_id")).alias("record_id"), "url", "payload", "size", "digest", F.when(F.col("ties").isNotNull() & ~stored, name(F.col("first_id"))).alias("refers_to"))
    slim = records.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b"")))
    slim.mapInArrow(_packed, "piece binary").select(F.col("piece").cast("string").alias("value")).write.option("compression", "none").text(folder)


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Start and size of every stored member of a ZIP file, from its central directory."""
    size = file.size()
    tail = file.read_at(min(size, 65557), max(0, size - 65557))
    end = tail.rfind(_END)
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20:end + 22], "little") != len(tail):
        end = tail.rfind(_END, 0, end)
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    length, start = struct.unpack_from("<2I", tail, end + 12)
    if tail[end - 20:end - 16] == _LOCATOR:
        end64 = file.read_at(56, struct.unpack_from("<Q", tail, end - 12)[0])
        length, start = struct.unpack_from("<2Q", end64, 40)
    directory, at, found = file.read_at(length, start), 0, {}
    while directory[at:at + 4] == _CENTRAL:
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, whole, n, extra, comment = struct.unpack_from("<2I3H", directory, at + 20)
        offset, = struct.unpack_from("<I", directory, at + 42)
        name, field = directory[at + 46:at + 46 + n].decode(), at + 46 + n
        while field < at + 46 + n + extra:
            kind, width = struct.unpack_from("<2H", directory, field)
            if kind == 1:  # 64-bit values stand for those that are all ones, in this order
                wide = iter(struct.unpack_from(f"<{width // 8}Q", directory, field + 4))
                whole, packed, offset = (next(wide) if v == _BIG else v for v in (whole, packed, offset))
            field += 4 + width
        if method == 0:
            name_size, extra_size = struct.unpack("<2H", file.read_at(4, offset + 26))
            found[name] = (offset + 30 + name_size + extra_size, packed)
        at += 46 + n + extra + comment
    return found


def parse_record(data: bytes) -> tuple:
    """A record's columns.  Raises ValueError if a payload doesn't match its digest."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
    return (fields["WARC-Record-ID"].strip("<>"), fields["WARC-Type"], fields.get("WARC-Target-URI"), fields.get("WARC-Refers-To", "").strip("<>") or None,
            int(headers["Content-Length"]), digest, None if revisit else payload)


def _ranges(index: bytes) -> Iterator[list[tuple[int, int]]]:
    """Offsets and lengths of neighbouring records, as many as fit into one read."""
    held: list[tuple[int, int]] = []
    for line in index.splitlines():
        entry = json.loads(line)
        if held and entry["offset"] + entry["length"] - held[0][0] > READ_BYTES:
            yield held
            held = []
        held.append((entry["offset"], entry["length"]))
    if held:
        yield held


def read_packages(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the packages in `folder`, with the columns RECORD_COLUMNS names; payload is null for revisits, or for all without `payloads`."""
    names = [c.split()[0] for c in RECORD_COLUMNS.split(", ")]
    types = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]] for c in RECORD_COLUMNS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            uri = path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path
            system, place = pyarrow.fs.FileSystem.from_uri(uri)
            with system.open_input_file(place) as file:
                found = members(file)
                start, index = found[RECORDS][0], file.read_at(found[INDEX][1], found[INDEX][0])
                for near in _ranges(index):
                    first, data = near[0][0], file.read_at(sum(near[-1]) - near[0][0], start + near[0][0])
                    rows = [parse_record(data[a - first:a - first + n]) for a, n in near]
                    columns = list(zip(*rows))
                    if not payloads:
                        columns[-1] = [None] * len(rows)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return spark.read.format("binaryFile").load(folder).where("length > 0").select("path").mapInArrow(read, RECORD_COLUMNS)


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as packages into the shared checkpoint folder and list the records read back from them."""
    place = scratch_path(spark, "packages")
    write_packages(read_table(spark, folder, "pages"), place)
    page = lambda c: F.expr(f"try_cast(substring_index({c}, ':', -1) as bigint)")
    return read_packages(spark, place, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))

"""WARC files as a Spark data source.

Reading plans one partition for each file.  Filters on header columns are pushed
into the reader, which parses a record's headers first and unpacks its payload
only if the record is wanted and the ``payload`` column was asked for in the
schema.  Records are gzip members that state their own length, so an unwanted
one is passed over without unpacking it; archives without that length, and
unpacked ones, are read as well.

Files are opened with ``pyarrow.fs``, so folders can be local, HDFS or object storage.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

SCHEMA = (
    "record_id string, record_type string, date string, target_uri string, "
    "refers_to string, payload_digest string, payload_length long, payload binary"
)
_HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = b"\r\n\r\n"
_READ = 1 << 16
_BATCH_BYTES = 4 << 20


def register(spark: SparkSession) -> None:
    """Make format ``warc`` known to a session, with filters pushed down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc")``; option ``level`` is the gzip level."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("WARC folders are only appended to")
        return WarcWriter(self.options["path"], int(self.options.get("level", 1)))


def _line(name: str, value: str) -> str:
    """A header line; line breaks in a value would begin another header."""
    return f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A") + "\r\n"


def pack_record(record: dict, level: int = 1) -> bytes:
    """One record as a gzip member whose extra field ``sl`` holds its packed and unpacked length."""
    payload, revisit = record.get("payload") or b"", record["record_type"] == "revisit"
    length = record.get("payload_length")
    length = len(payload) if length is None else length
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block += b"" if revisit else payload
    head = "WARC/1.1\r\n"
    for column, name in _HEADERS.items():
        value = record.get(column)
        if value is not None:
            value = {"record_id": f"<{value}>", "refers_to": f"<{value}>", "payload_digest": f"sha1:{value}"}.get(column, value)
            head += _line(name, value)
    if revisit:
        head += _line("WARC-Profile", _IDENTICAL_PAYLOAD)
    head += _line("Content-Type", "application/http; msgtype=response") + _line("Content-Length", str(len(block)))
    whole = head.encode() + b"\r\n" + block + _END
    packer = zlib.compressobj(level, zlib.DEFLATED, -15)
    packed = packer.compress(whole) + packer.flush()
    # A length that does not fit is left at 0, and readers then unpack the record to find its end.
    extra = struct.pack("<2sHII", b"sl", 8, *(n if n < 1 << 32 else 0 for n in (len(packed) + 32, len(whole))))
    front = b"\x1f\x8b\x08\x04" + bytes(4) + b"\x00\xff" + struct.pack("<H", len(extra)) + extra
    return front + packed + struct.pack("<II", zlib.crc32(whole), len(whole) & 0xFFFFFFFF)


@dataclass
class WrittenFile(WriterCommitMessage):
    """Where a finished task left its file, and the name it gets when the job commits."""

    waiting: str
    final: str


class WarcWriter(DataSourceArrowWriter):
    """One file for each task, moved into place when the whole job is done, so retried tasks leave no copies."""

    def __init__(self, path: str, level: int) -> None:
        self.path, self.level = path, level
        self.waiting = f"_waiting-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(f"{folder}/{self.waiting}", recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{folder}/{self.waiting}/{name}", compression=None) as out:
            for batch in iterator:
                for row in range(batch.num_rows):
                    record = {column: batch.column(i)[row].as_py() for i, column in enumerate(batch.schema.names)}
                    out.write(pack_record(record, self.level))
        return WrittenFile(f"{folder}/{self.waiting}/{name}", f"{folder}/{name}")

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            store.move(message.waiting, message.final)
        self._forget(store, folder)

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        self._forget(*fs.FileSystem.from_uri(self.path))

    def _forget(self, store: fs.FileSystem, folder: str) -> None:
        if store.get_file_info(f"{folder}/{self.waiting}").type == fs.FileType.Directory:
            store.delete_dir(f"{folder}/{self.waiting}")


class _Unpacked:
    """Bytes of one record, unpacked only as far as they are asked for."""

    def __init__(self, file: pa.NativeFile, start: int) -> None:
        self.file, self.start = file, start
        file.seek(start)
        front = file.read(24)
        self.packed = front[:2] == b"\x1f\x8b"
        self.length = None
        if self.packed and front[3:4] == b"\x04" and front[12:14] == b"sl":
            self.length = struct.unpack("<I", front[16:20])[0]
        file.seek(start)
        self.inflate = zlib.decompressobj(31)
        self.data = bytearray()

    def more(self) -> bool:
        """Unpack some more; False at the end of the record's file or member."""
        if self.packed and self.inflate.eof:
            return False
        chunk = (self.inflate.unconsumed_tail if self.packed else b"") or self.file.read(_READ)
        self.data += self.inflate.decompress(chunk, _READ) if self.packed else chunk
        return bool(chunk)

    def upto(self, size: int) -> bytes:
        while len(self.data) < size and self.more():
            pass
        return bytes(self.data[:size])

    def end(self, size: int) -> int:
        """Offset of the next record; ``size`` is this one's unpacked length."""
        if not self.packed:
            return self.start + size
        if self.length:
            return self.start + self.length
        while not self.inflate.eof and self.more():
            self.data.clear()
        return self.file.tell() - len(self.inflate.unused_data)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def read_records(file: pa.NativeFile, wanted: dict[str, set], with_payload: bool = True) -> Iterator[dict]:
    """Records whose header columns have one of the ``wanted`` values.

    A record cut off within its header is passed over: an unpacked file ends
    there, and a packed one goes on with its next member.  One cut off later
    comes with the part of its payload that is there.
    """
    at, size = 0, file.size()
    while at < size:
        record = _Unpacked(file, at)
        while _END not in record.data and record.more():
            pass
        head, found, _ = record.data.partition(_END)
        if not found:
            at = record.end(size - at)
            continue
        fields = _fields(head)
        block, whole = len(head) + 4, len(head) + 8 + int(fields.get("content-length", 0))
        row = {column: fields.get(name.lower()) for column, name in _HEADERS.items()}
        row = {c: v.strip("<>") if v and c in ("record_id", "refers_to") else v for c, v in row.items()}
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
        if all(row[column] in values for column, values in wanted.items()):
            is_http = record.upto(min(block + 5, whole))[block:] == b"HTTP/"
            searched = block
            while is_http and record.data.find(_END, searched) < 0 and len(record.data) < whole:
                searched = max(block, len(record.data) - len(_END))
                if not record.more():
                    break
            http = record.data[block:whole].partition(_END)[0] if is_http else b""
            length = _fields(http).get("content-length") if is_http else None
            body = block + (len(http) + 4 if is_http else 0)
            row["payload_length"] = int(length) if length else max(0, whole - 4 - body)
            row["payload"] = record.upto(whole - 4)[body:] if with_payload and row["record_type"] != "revisit" else None
            yield row
        at = record.end(whole)


@dataclass
class WarcFile(InputPartition):
    """One archive file."""

    path: str


class WarcReader(DataSourceReader):
    """Reads the files of a folder, or one file."""

    def __init__(self, path: str, schema: StructType) -> None:
        self.path, self.columns = path, schema.names
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality and membership tests of header columns; the rest is left to Spark."""
        for item in filters:
            column = item.attribute[0] if isinstance(item, EqualTo | In) else None
            if column in _HEADERS:
                values = {item.value} if isinstance(item, EqualTo) else set(item.value)
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield item

    def partitions(self) -> list[InputPartition]:
        store, path = fs.FileSystem.from_uri(self.path)
        info = store.get_file_info(path)
        found = [info] if info.type == fs.FileType.File else store.get_file_info(fs.FileSelector(path))
        return [WarcFile(f.path) for f in found if f.type == fs.FileType.File and f.path.endswith((".warc", ".warc.gz"))]

    def read(self, partition: WarcFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        types = {"payload": pa.binary(), "payload_length": pa.int64()}
        schema = pa.schema([(name, types.get(name, pa.string())) for name in self.columns])
        store = fs.FileSystem.from_uri(self.path)[0]
        rows, size = [], 0
        with store.open_input_file(partition.path) as file:
            for row in read_records(file, self.wanted, "payload" in self.columns):
                rows.append({name: row[name] for name in self.columns})
                size += 500 + len(row["payload"] or b"")
                if size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

"""Parse and build WARC records (ISO 28500), and read and write WARC files as one binary `record` per row."""

import base64
import gzip
import hashlib
import io
import posixpath
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO, Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import SLICE_BYTES, apply_kernel
from tallyhouse.sources import files

VERSION = "WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 6
# A gzip member ends with the most significant byte of its uncompressed size, which is zero below 16 MiB.
_MEMBER_END = b"\0"
_FILE_ROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_no": pa.int64(),
        "record": pa.binary(),
        "damage": pa.string(),
    }
)


@dataclass(frozen=True)
class Head:
    """The start line and header fields of a WARC record or HTTP message, preserving field order and case."""

    first_line: str
    fields: list[tuple[str, str]]

    @classmethod
    def parse(cls, raw_header: bytes) -> "Head":
        first_line, *lines = raw_header.decode(errors="replace").split("\n")
        fields = []
        for line in lines:
            if line.startswith((" ", "\t")) and fields:
                fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
            elif ":" in line:
                name, _, value = line.partition(":")
                fields.append((name.strip(), value.strip()))
        return cls(first_line.strip(), fields)

    def by_name(self) -> dict[str, str]:
        """Return the first value of each field, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def _block_length(header: Head) -> int:
    length = header.by_name().get("content-length", "")
    if not header.first_line.startswith("WARC/") or not (
        length.isascii() and length.isdigit()
    ):
        raise ValueError("not a WARC record")
    return int(length)


def parse_record(record: bytes) -> tuple[Head, bytes]:
    """Parse a record into its header and content block. Raises ValueError if it is malformed or truncated."""
    raw_header, _, rest = record.partition(BLANK_LINE)
    header = Head.parse(raw_header)
    length = _block_length(header)
    if len(rest) < length:
        raise ValueError("cut record")
    return header, rest[:length]


def digest(content: bytes) -> str:
    """Return the conventional WARC digest: base32-encoded SHA-1 with an algorithm prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(labelled_digest: str | None, content: bytes) -> bool | None:
    """Check a base32 or hex digest against the content. Returns None if it is missing or its algorithm is unknown."""
    algorithm, _, expected = (
        (labelled_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return expected == actual.hex() or expected.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def build_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a record, omitting fields whose value is None and adding the block's digest and length."""
    fields = [
        *fields,
        ("WARC-Block-Digest", digest(block)),
        ("Content-Length", str(len(block))),
    ]
    lines = [
        f"{name}: {value}".replace("\r", " ").replace("\n", " ")
        for name, value in fields
        if value is not None
    ]
    return b"".join(
        ["\r\n".join([VERSION, *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read `length` bytes in chunks, so a corrupt length cannot allocate more memory than the file's content needs."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, SLICE_BYTES)))
        if not chunks[-1]:
            raise ValueError("cut record")
        length -= len(chunks[-1])
    return b"".join(chunks)


def _split_records(content: pa.Buffer) -> Iterator[tuple[bytes | None, str | None]]:
    """Yield (record, None) for each record in a file, then (None, error message) if the remainder is unreadable."""
    raw_stream = io.BufferedReader(pa.BufferReader(content))
    stream = (
        gzip.open(raw_stream)
        if raw_stream.peek().startswith(_GZIP_MAGIC)
        else raw_stream
    )
    lines = []
    try:
        for line in stream:
            if line := line.rstrip(b"\r\n"):
                lines.append(line)
            elif lines:
                header, lines = b"\r\n".join(lines), []
                yield header + BLANK_LINE + _read_exactly(
                    stream, _block_length(Head.parse(header))
                ) + BLANK_LINE, None
        if lines:
            raise ValueError("cut record")
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield None, str(error)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of `path`, `record_no` (zero-based) and `record`.

    A corrupt file yields the records before the corruption, then a row with a null record and the error message in
    `damage`. Each task holds one raw file in memory, which must be under 2 GB, and decompresses it record by record.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                for record_no, (record, error) in enumerate(
                    _split_records(content.as_buffer())
                ):
                    rows.append(
                        {
                            "path": file_path.as_py(),
                            "record_no": record_no,
                            "record": record,
                            "damage": error,
                        }
                    )
                    buffered_bytes += len(record or b"")
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _FILE_ROW_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _FILE_ROW_SCHEMA)

    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    return archives.mapInArrow(
        extract_records, "path string, record_no long, record binary, damage string"
    )


def _gzip_members(records: pa.Array) -> pa.Array:
    """Compress each record as a gzip member, appending an empty member where needed to end with `_MEMBER_END`."""
    members = (
        gzip.compress(record, _GZIP_LEVEL, mtime=0) for record in records.to_pylist()
    )
    empty = gzip.compress(b"", mtime=0)
    return pa.array(
        [
            member if member.endswith(_MEMBER_END) else member + empty
            for member in members
        ],
        pa.binary(),
    )


def write_warc(
    df: DataFrame,
    path: str,
    column: str = "record",
    compression: Literal["gzip", "none"] = "gzip",
) -> None:
    """Write the non-null records in `column` as one WARC file per partition. `path` must not already exist.

    Records are compressed individually, as the standard recommends, so a reader can seek to any record's offset.
    Spark's text writer commits the files, so task retries do not produce duplicate records.
    """
    encoded, terminator, suffix = {
        "gzip": (
            apply_kernel(lambda: _gzip_members, "binary", F.col(column)),
            _MEMBER_END,
            ".warc.gz",
        ),
        "none": (F.col(column), BLANK_LINE, ".warc"),
    }[compression]
    # Strip the terminator: the writer appends it to each row and otherwise writes the bytes unchanged.
    unterminated = F.substring(
        "stored", F.lit(1), F.length("stored") - len(terminator)
    ).cast("string")
    records = df.filter(F.col(column).isNotNull()).select(encoded.alias("stored"))
    records.select(unterminated).write.text(path, "none", terminator.decode())
    for name in files.list_names(df.sparkSession, path):
        part_path = posixpath.join(path, name)
        files.rename(
            df.sparkSession, part_path, part_path.removesuffix(".txt") + suffix
        )

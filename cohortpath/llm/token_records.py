"""Token sequences in files of length-delimited binary records, with an offset index.

A file holds records end to end, each framed as

    length of the payload   8 bytes
    its masked checksum     4 bytes
    payload                 doc_id (8 bytes), bytes per id (4 bytes), the ids
    its masked checksum     4 bytes

all little-endian. A checksum is the CRC-32, rotated right by 15 bits plus a
constant, so that checksums of data that itself holds checksums stay sound. The
index is a Parquet table with each record's file, offset and length, by which
records can be read in any order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortpath.llm.arrow_text import text_blocks
from cohortpath.llm.tokenizer_json import piece_memo

_MASK = 0xA282EAD8
_HEAD, _HEAD_BYTES = "<qI", 12
_FRAME = 16  # bytes of a record besides its payload
_READ_ROWS = 2_000_000  # ids returned at a time
_INDEX = "doc_id long, file string, offset long, length long, n_tokens long"


class DamagedRecord(ValueError):
    """A record's length or payload doesn't match its checksum."""


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), payload,
                     struct.pack("<I", masked_checksum(payload))))


def read_frame(stream) -> bytes | None:
    """The next record's payload, checked; None at the end."""
    head = stream.read(12)
    if not head:
        return None
    if len(head) < 12 or masked_checksum(head[:8]) != struct.unpack("<I", head[8:])[0]:
        raise DamagedRecord("length")
    size = struct.unpack("<Q", head[:8])[0]
    body = stream.read(size + 4)
    if len(body) < size + 4 or masked_checksum(body[:-4]) != struct.unpack("<I", body[-4:])[0]:
        raise DamagedRecord("payload")
    return body[:-4]


def _ids(payload: bytes) -> tuple[int, np.ndarray]:
    doc_id, width = struct.unpack_from(_HEAD, payload)
    return doc_id, np.frombuffer(payload, f"<u{width}", offset=_HEAD_BYTES).astype("<u4")


def write_records(documents: DataFrame, tokenizer: str, end_id: int, folder: str) -> None:
    """Encode every text, add ``end_id`` and write the records in ascending doc_id order.

    ``tokenizer`` is the content of a tokenizers JSON file. ``folder`` must be new
    and reachable from every executor. Each task writes one file under a name of
    its own attempt and then renames it, so a repeated task replaces it whole.
    A null text counts as empty, and rows without a doc_id come first, as id -1.
    Rows that repeat are written as often as they occur; other columns are left out.
    """
    content = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"records-{task.partitionId():06d}.bin"
        store, path = fs.FileSystem.from_uri(folder)
        draft = f"{path}/_{task.taskAttemptId()}-{name}"
        store.create_dir(path)
        memo, dtype = piece_memo(content.value)
        width, end, at, any_rows = np.dtype(dtype).itemsize, dtype(end_id).tobytes(), 0, False
        with store.open_output_stream(draft) as out:
            for batch in text_blocks(batches, "text"):
                any_rows = True
                tokens, starts = memo.encode(batch.column("text"))
                packed, cuts = tokens.tobytes(), (starts * width).tolist()
                ids = batch.column("doc_id").to_pylist()
                records = [frame(struct.pack(_HEAD, i, width) + packed[a:b] + end)
                           for i, a, b in zip(ids, cuts, cuts[1:])]
                out.write(b"".join(records))
                sizes = np.array([len(r) for r in records])
                offsets = at + np.cumsum(sizes) - sizes
                at += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([name] * len(ids)), pa.array(offsets),
                     pa.array(sizes), pa.array((sizes - _FRAME - _HEAD_BYTES) // width)],
                    ["doc_id", "file", "offset", "length", "n_tokens"])
        if any_rows:
            store.move(draft, f"{path}/{name}")
        else:
            store.delete_file(draft)

    (documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, _INDEX).write.parquet(f"{folder}/index"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records: doc_id, start (ids of all records before it) and ids (4-byte little-endian)."""
    index = spark.read.schema(_INDEX).parquet(f"{folder}/index")
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("file")) - F.col("n")  # a row per file
    starts = files.select("file", before.alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in
                 zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "start", "ids"])

        for file in (row for b in batches for row in b.to_pylist()):
            rows, start, held = [], file["start"], 0
            with store.open_input_stream(f"{path}/{file['file']}", buffer_size=1 << 20) as stream:
                while (payload := read_frame(stream)) is not None:
                    doc_id, ids = _ids(payload)
                    rows.append((doc_id, start, ids.tobytes()))
                    start, held = start + len(ids), held + len(ids)
                    if held > _READ_ROWS:
                        yield batch(rows)
                        rows, held = [], 0
            if rows:
                yield batch(rows)

    return (starts.repartition(max(1, files.count()))
            .mapInArrow(run, "doc_id long, start long, ids binary"))


def fetch_records(entries: DataFrame, folder: str) -> DataFrame:
    """The records of some index rows, read by offset, in the order of the rows.

    For shuffled reads: ``entries`` are rows of the index table in any order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        files: dict[str, pa.NativeFile] = {}
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["file"] not in files:
                    files[row["file"]] = store.open_input_file(f"{path}/{row['file']}")
                files[row["file"]].seek(row["offset"])
                found.append(_ids(read_frame(files[row["file"]])))
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in found], pa.int64()),
                 pa.array([ids.tobytes() for _, ids in found], pa.binary())], ["doc_id", "ids"])

    return entries.select("file", "offset").mapInArrow(run, "doc_id long, ids binary")


def record_digests(records: DataFrame) -> DataFrame:
    """Per record: doc_id, start, n_tokens and ids_crc32, the CRC-32 of its 4-byte ids."""
    return records.select("doc_id", "start",
                          F.expr("cast(octet_length(ids) / 4 as long)").alias("n_tokens"),
                          F.crc32("ids").alias("ids_crc32"))

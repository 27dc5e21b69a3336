"""Token ids of a corpus in bit-packed files.

Every id takes the fewest bits that hold the vocabulary's largest id, lowest bit first.
A file is a row of blocks and an index:

    block:   packed ids of whole documents, ``(n_ids * width + 7) // 8`` bytes
    index:   per document ``doc_id`` (int64), has an id (uint8), n_ids (int64);
             per block    first byte, first document, first id (int64 each)
    trailer: width, n_documents, n_blocks (int64 each), magic ``IDPACK01``

A reader finds any document or id range from the index, reads the blocks that hold it
and unpacks them with numpy.  Files hold documents in ascending ``doc_id`` order, and
follow each other in that order too.

Defined results: a NULL text has the end id alone; a NULL ``doc_id`` sorts first and reads
back as NULL; rows that share a ``doc_id`` stay in one file, in the order of their texts.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.elias_fano import filesystem
from feedlake.llm.subword import encoder
from feedlake.workspace import new_run_dir

MAGIC = b"IDPACK01"
BLOCK_IDS = 1 << 20


def id_width(vocab_size: int) -> int:
    """Bits that hold every id below ``vocab_size``."""
    return max(1, (vocab_size - 1).bit_length())


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Pack ids into ``width`` bits each, lowest bit first."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = np.unpackbits(ids.view(np.uint8), bitorder="little").reshape(-1, 32)[:, :width]
    return np.packbits(bits, bitorder="little").tobytes()


def unpack_ids(data: bytes, n: int, width: int, first: int = 0) -> np.ndarray:
    """The ``n`` ids from number ``first`` on."""
    if width in (8, 16, 32):
        return np.frombuffer(data, dtype=f"<u{width // 8}", count=n, offset=first * width // 8).astype("<u4")
    start = first * width
    part = np.frombuffer(data, dtype=np.uint8)[start // 8 : ((first + n) * width + 7) // 8]
    bits = np.zeros((n, 32), dtype=np.uint8)
    bits[:, :width] = np.unpackbits(part, bitorder="little")[start % 8 : start % 8 + n * width].reshape(n, width)
    return np.packbits(bits, bitorder="little").view("<u4")


class PackedWriter:
    """Writes one file, a block at a time."""

    def __init__(self, sink, width: int):
        self.sink, self.width = sink, width
        self.docs: list[int | None] = []
        self.sizes: list[int] = []
        self.blocks: list[tuple[int, int, int]] = []
        self.held: list[bytes] = []
        self.held_ids = self.at = self.n_ids = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        if not self.held:
            self.blocks.append((self.at, len(self.docs), self.n_ids))
        self.docs.append(doc_id)
        self.sizes.append(len(ids) // 4)
        self.held.append(ids)
        self.held_ids += len(ids) // 4
        self.n_ids += len(ids) // 4
        if self.held_ids >= BLOCK_IDS:
            self._flush()

    def _flush(self) -> None:
        data = pack_ids(np.frombuffer(b"".join(self.held), dtype="<u4"), self.width)
        self.sink.write(data)
        self.at += len(data)
        self.held, self.held_ids = [], 0

    def close(self) -> None:
        if self.held:
            self._flush()
        for values, kind in (
            ([d or 0 for d in self.docs], "<i8"),
            ([d is not None for d in self.docs], "u1"),
            (self.sizes, "<i8"),
            (self.blocks, "<i8"),
            ([self.width, len(self.docs), len(self.blocks)], "<i8"),
        ):
            self.sink.write(np.array(values, dtype=kind).tobytes())
        self.sink.write(MAGIC)
        self.sink.close()


class PackedReader:
    """Random access to one file's documents."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        trailer = self._read(size - 32, 32)
        if trailer[24:] != MAGIC:
            raise ValueError("not a packed id file")
        self.width, n_docs, n_blocks = np.frombuffer(trailer, dtype="<i8", count=3).tolist()
        index = self._read(size - 32 - 17 * n_docs - 24 * n_blocks, 17 * n_docs + 24 * n_blocks)
        known = np.frombuffer(index, dtype="u1", count=n_docs, offset=8 * n_docs)
        self.doc_ids = np.ma.array(np.frombuffer(index, dtype="<i8", count=n_docs), mask=known == 0)
        self.starts = np.concatenate([[0], np.cumsum(np.frombuffer(index, dtype="<i8", count=n_docs, offset=9 * n_docs))])
        self.blocks = np.frombuffer(index, dtype="<i8", offset=17 * n_docs).reshape(-1, 3)

    def _read(self, at: int, n: int) -> bytes:
        self.source.seek(at)
        return self.source.read(n)

    def ids(self, doc: int) -> np.ndarray:
        """The ids of the file's document number ``doc``; reads only the bytes that hold them."""
        at, _, first_id = self.blocks[np.searchsorted(self.blocks[:, 1], doc, side="right") - 1].tolist()
        bit, n = (int(self.starts[doc]) - first_id) * self.width, int(self.starts[doc + 1] - self.starts[doc])
        data = self._read(at + bit // 8, (bit % 8 + n * self.width + 7) // 8)
        if bit % 8 == 0:
            return unpack_ids(data, n, self.width)
        bits = np.unpackbits(np.frombuffer(data, dtype=np.uint8), bitorder="little")[bit % 8 : bit % 8 + n * self.width]
        return unpack_ids(np.packbits(bits, bitorder="little").tobytes(), n, self.width)

    def scan(self) -> Iterator[tuple[int, np.ndarray]]:
        """Each block's first document and all its ids."""
        for k, (at, doc, first_id) in enumerate(self.blocks.tolist()):
            stop = self.blocks[k + 1, 2] if k + 1 < len(self.blocks) else self.starts[-1]
            n = int(stop - first_id)
            yield doc, unpack_ids(self._read(at, (n * self.width + 7) // 8), n, self.width)


def write_packed(docs: DataFrame, root: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``doc_id`` and ``text``, append ``end_id`` to each document and write files under ``root``.

    ``root`` must be a folder that every executor reaches.  Returns the manifest, one row a
    file (``file``, ``first_doc``, ``n_docs``, ``n_ids``), stored under ``root`` as well.  A task
    that runs again writes a new file; only the files in the manifest count.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer = encoder(tokenizer), None
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for row, ids in encode.encode_column(batch.column("text")):
                if writer is None:
                    fs, folder = filesystem(root)
                    name = f"{uuid.uuid4().hex}.ids"
                    writer = PackedWriter(fs.open_output_stream(f"{folder}/{name}"), id_width(encode.vocab_size))
                writer.add(doc_ids[row], ids.tobytes() + end)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict(
                {"file": [name], "first_doc": pa.array([writer.docs[0]], pa.int64()), "n_docs": [len(writer.docs)], "n_ids": [writer.n_ids]}
            )

    fs, folder = filesystem(root)
    fs.create_dir(folder, recursive=True)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, "file string, first_doc long, n_docs long, n_ids long").write.parquet(f"{root}/manifest")
    return docs.sparkSession.read.parquet(f"{root}/manifest")


def read_packed(spark: SparkSession, root: str) -> DataFrame:
    """All documents of the files under ``root``.

    ``start`` counts the ids of all documents before; ``ids`` holds little-endian unsigned
    32-bit integers, ready for ``numpy.frombuffer(ids, "<u4")``.
    """
    files = sorted(
        spark.read.parquet(f"{root}/manifest").collect(),  # one row a file
        key=lambda f: (f.first_doc is not None, f.first_doc),
    )
    starts = np.cumsum([0, *(f.n_ids for f in files)]).tolist()
    schema = "doc_id long, start long, ids binary"
    if not files:
        return spark.createDataFrame([], schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = filesystem(root)
        for batch in batches:
            for name, base in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                with fs.open_input_file(f"{folder}/{name}") as source:
                    reader = PackedReader(source)
                    for doc, ids in reader.scan():
                        stop = np.searchsorted(reader.starts, reader.starts[doc] + len(ids))
                        bounds = reader.starts[doc : stop + 1]
                        offsets = (bounds - bounds[0]).astype(np.int32) * 4
                        data = pa.Array.from_buffers(
                            pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
                        )
                        docs = reader.doc_ids[doc:stop]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(docs.data, mask=np.ma.getmaskarray(docs)), pa.array(bounds[:-1] + base), data],
                            names=["doc_id", "start", "ids"],
                        )

    listed = spark.createDataFrame([(f.file, s) for f, s in zip(files, starts)], "file string, start long")
    return listed.repartition(len(files)).mapInArrow(read, schema)


def pack_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, end each with id 0, write packed files and digest what they hold."""
    root = new_run_dir(spark, "token_ids")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_packed(docs, root, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)
    return read_packed(spark, root).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )

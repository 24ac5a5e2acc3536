"""Token-id files with access to single documents.

A file holds documents in ascending id order.  Each document's ids are one zstandard frame,
compressed with a dictionary that all files share, so that short documents compress well and can
still be read alone.  A folder holds the files in ``files`` and the dictionary in ``dictionary``, a
Parquet table of one value.  Layout of a file, all numbers little-endian:

    8 bytes   magic ``TOKFILE1``
    32 bytes  SHA-256 of the dictionary
    ...       the frames
    24 n      index: per document its id, the frame's position and its number of ids (int64 each)
    16 bytes  position of the index, number of documents (int64 each)
    1 byte    line feed, which ends the record for Spark's writer
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm import common, tokens
from marketframe.session import new_work_dir

MAGIC = b"TOKFILE1"
END_ID = 1
DICTIONARY_BYTES = 64 << 10
TRAINING_DOCUMENTS = 1000
"""Documents that the dictionary is trained on, chosen by a hash of their id."""
FILE_BYTES = 32 << 20


def train_dictionary(docs: DataFrame, tokenizer: str, end: int = END_ID) -> bytes:
    """A zstandard dictionary of serialized ids; empty where there is too little text for one."""
    chosen = (docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(TRAINING_DOCUMENTS))
    sample = docs.join(F.broadcast(chosen), "doc_id").select("text").repartition(1)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = [ids + end.to_bytes(4, "little") for batch in batches
                   for part in common.text_slices(batch)
                   for ids in tokens.encoder(tokenizer).encode(common.utf8(part))]
        try:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
        except zstandard.ZstdError:
            trained = b""
        yield pa.RecordBatch.from_pydict({"dictionary": pa.array([trained], pa.binary())})

    found = sample.mapInArrow(train, "dictionary binary").first()
    return bytes(found["dictionary"]) if found else b""


def build_file(rows: list[tuple[int, int, bytes]], dictionary: bytes) -> bytes:
    """One file of (document id, number of ids, frame), without its last line feed."""
    ids, counts, frames = zip(*rows, strict=True)
    ends = np.cumsum([len(f) for f in frames]) + len(MAGIC) + 32
    index = np.column_stack([ids, np.concatenate([[len(MAGIC) + 32], ends[:-1]]), counts])
    return b"".join([MAGIC, hashlib.sha256(dictionary).digest(), *frames,
                     index.astype("<i8").tobytes(),
                     np.array([ends[-1], len(rows)], "<i8").tobytes()])


def read_index(content: bytes, dictionary: bytes) -> np.ndarray:
    """Id, position and number of ids of each document in a file."""
    if content[:8] != MAGIC or content[8:40] != hashlib.sha256(dictionary).digest():
        raise ValueError("not a token file, or written with another dictionary")
    at, n = np.frombuffer(content[-17:-1], "<i8")
    return np.frombuffer(content, "<i8", 3 * n, at).reshape(n, 3)


def decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def read_document(content: bytes, dictionary: bytes, doc_id: int) -> np.ndarray:
    """The ids of one document, found by the index; KeyError if the file lacks it."""
    index = read_index(content, dictionary)
    i = int(np.searchsorted(index[:, 0], doc_id))
    if i == len(index) or index[i, 0] != doc_id:
        raise KeyError(doc_id)
    frame = decompressor(dictionary).decompressobj().decompress(content[index[i, 1]:])
    return np.frombuffer(frame, "<u4")


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end: int = END_ID) -> None:
    """Encode ``doc_id, text`` (NULL: empty), append ``end`` and write all to the folder ``path``.

    Ids are unique as :func:`common.unique_documents` makes them.  Spark's own writer commits the
    files, so a lost executor leaves no partial ones.
    """
    dictionary = train_dictionary(docs, tokenizer, end)
    docs.sparkSession.createDataFrame([(dictionary,)], "dictionary binary").coalesce(1).write.parquet(
        f"{path}/dictionary")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        rows, size = [], 0
        for batch in batches:
            for part in common.text_slices(batch):
                ids = tokens.encoder(tokenizer).encode(common.utf8(part))
                for doc, x in zip(part["doc_id"].to_pylist(), ids, strict=True):
                    frame = packer.compress(x + end.to_bytes(4, "little"))
                    rows.append((doc, len(x) // 4 + 1, frame))
                    size += len(frame)
                if size > FILE_BYTES:
                    yield pa.RecordBatch.from_pydict({"file": [build_file(rows, dictionary)]})
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pydict({"file": [build_file(rows, dictionary)]})

    parts = max(docs.sparkSession.sparkContext.defaultParallelism,
                int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    (common.unique_documents(docs).repartitionByRange(parts, "doc_id")
     .sortWithinPartitions("doc_id").mapInArrow(write, "file binary")
     .select(F.col("file").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(f"{path}/files"))


def open_token_files(spark: SparkSession, path: str) -> tuple[DataFrame, bytes]:
    """``path, content`` of the files in a folder, and their dictionary."""
    dictionary = spark.read.parquet(f"{path}/dictionary").first()["dictionary"]
    files = spark.read.format("binaryFile").load(f"{path}/files").where("length > 0")
    return files.select("path", "content"), bytes(dictionary)


def load_document(spark: SparkSession, path: str, doc_id: int) -> np.ndarray:
    """The ids of one document in a folder of token files; KeyError if there is none."""
    files, dictionary = open_token_files(spark, path)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"].to_pylist():
                with suppress(KeyError):
                    ids = read_document(content, dictionary, doc_id).tobytes()
                    yield pa.RecordBatch.from_pydict({"ids": pa.array([ids], pa.binary())})

    found = files.mapInArrow(find, "ids binary").first()
    if not found:
        raise KeyError(doc_id)
    return np.frombuffer(found["ids"], "<u4")


def scan_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of all files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it.
    """
    files, dictionary = open_token_files(spark, path)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = decompressor(dictionary)
        for batch in batches:
            for name, content in zip(*(batch[c].to_pylist() for c in ("path", "content")),
                                     strict=True):
                index = read_index(content, dictionary)
                ends = np.append(index[1:, 1], np.frombuffer(content[-17:-9], "<i8"))
                crc = [zlib.crc32(reader.decompress(content[a:b]))
                       for a, b in zip(index[:, 1], ends, strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "file": [name] * len(index), "doc_id": index[:, 0].copy(),
                    "before": np.cumsum(index[:, 2]) - index[:, 2],
                    "n_tokens": index[:, 2].copy(), "ids_crc32": pa.array(crc, pa.int64())})

    rows = common.staged(files.mapInArrow(
        scan, "file string, doc_id long, before long, n_tokens long, ids_crc32 long"), "token-rows")
    files = rows.groupBy("file").agg(F.min("doc_id").alias("first"),
                                     F.sum("n_tokens").alias("total"))
    order = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("at"))
    return rows.join(files, "file").select(
        "doc_id", (F.col("at") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


@common.result_only
def tokenized_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents written as token files, and what the files hold of each."""
    path = new_work_dir(spark, "token-files")
    write_token_files(common.read(spark, base_dir, "documents"), tokens.default_tokenizer(), path)
    return scan_token_files(spark, path)

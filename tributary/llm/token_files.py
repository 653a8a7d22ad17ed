"""Token-id files with single-document access.

A data set is a folder of shard files in ascending doc_id order and one shared
zstandard dictionary, trained on serialized id arrays. Every document is its own
frame, so one short document is read without its neighbours and still compresses
well. Shard layout, little-endian:

    frames | doc_id int64 * n | frame end uint64 * n | tokens uint64 * n
    | n uint64 | bytes per id uint8 | dictionary hash, 8 bytes | b"IDZ1"

A task names its file anew on every attempt and reports it; only reported files
belong to the data set, so a lost executor leaves no wrong or doubled document.
"""

from __future__ import annotations

import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.tokens import encoder, slices, tokenizer_path
from tributary.session import work_path
from tributary.sources.tables import read_table

MAGIC = b"IDZ1"
FOOTER = "<QB8s4s"
NO_ID = -(2**63)


def file_system(path: str):
    """The store behind a path or URI, and the path inside it."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(path)


def train_dictionary(docs: DataFrame, tokenizer: str, documents: int = 1000, max_chars: int = 8192) -> bytes:
    """A shared dictionary from ``documents`` short documents picked by hash.

    The bound only limits the sample: every document is compressed with the
    result. Too few samples to train on serve as the dictionary themselves.
    """
    sample = (
        docs.where(F.length("text").between(1, max_chars))
        .select("text", F.xxhash64("doc_id", "text").alias("pick"))
        .orderBy("pick").limit(documents)
    )
    width = id_width(tokenizer)

    def train(batches):
        import zstandard

        ids = [b for batch in batches for part in slices(batch["text"]) for b in encoder(tokenizer, True).encode(part)]
        ids = [np.frombuffer(b, "<u4").astype(f"<u{width}").tobytes() for b in ids]
        try:
            made = zstandard.train_dictionary(64 << 10, ids).as_bytes()
        except zstandard.ZstdError:
            made = b"".join(ids)[: 64 << 10]
        yield pa.RecordBatch.from_pydict({"dictionary": [made]})

    rows = sample.coalesce(1).mapInArrow(train, "dictionary binary").collect()
    return bytes(rows[0][0]) if rows else b""


def id_width(tokenizer: str) -> int:
    """Bytes that hold any id of the vocabulary: 2 or 4."""
    return 2 if encoder(tokenizer, True).tokenizer.get_vocab_size() <= 1 << 16 else 4


def dictionary_name(dictionary: bytes) -> str:
    import xxhash

    return xxhash.xxh64_hexdigest(dictionary)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> list[dict]:
    """Encode ``docs`` (doc_id, text) into shards in ascending doc_id order.

    Returns one entry per shard, in order: path, documents, tokens. Null text is
    an empty document (the end id alone); null doc_ids come first; rows that
    repeat a doc_id are kept, in any order among themselves; an empty table makes
    no shard. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    dictionary = train_dictionary(docs, tokenizer)
    name, width = dictionary_name(dictionary), id_width(tokenizer)
    fs, root = file_system(folder)
    fs.create_dir(root, recursive=True)
    with fs.open_output_stream(f"{root}/{name}.dictionary") as f:
        f.write(dictionary)
    end = struct.pack("<I", end_id)

    def write(batches):
        import zstandard

        press = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary))
        fs, root = file_system(folder)
        path, at, index, out = f"{root}/{uuid.uuid4().hex}.ids", 0, [], None
        for batch in batches:
            ids = [b for part in slices(batch["text"]) for b in encoder(tokenizer, True).encode(part)]
            for doc, found in zip(batch["doc_id"].to_pylist(), ids):
                out = out or fs.open_output_stream(path)
                frame = press.compress(np.frombuffer(found + end, "<u4").astype(f"<u{width}").tobytes())
                out.write(frame)
                at += len(frame)
                index.append((NO_ID if doc is None else doc, at, len(found) // 4 + 1))
        if out:
            columns = np.array(index, dtype="<i8").T
            out.write(columns.tobytes() + struct.pack(FOOTER, len(index), width, bytes.fromhex(name), MAGIC))
            out.close()
            yield pa.RecordBatch.from_pydict({
                "place": [TaskContext.get().partitionId()], "name": [path.rsplit("/", 1)[1]],
                "documents": [len(index)], "tokens": [int(columns[2].sum())],
            })

    shards = (
        docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(write, "place long, name string, documents long, tokens long").collect()
    )
    return [
        {"path": f"{folder}/{s.name}", "documents": s.documents, "tokens": s.tokens}
        for s in sorted(shards, key=lambda s: s.place)
    ]


class Shard:
    """One open shard: its index, and any document by position."""

    def __init__(self, path: str):
        import zstandard

        fs, inner = file_system(path)
        self.file = fs.open_input_file(inner)
        size = self.file.size()
        end = size - struct.calcsize(FOOTER)
        self.documents, self.width, name, magic = struct.unpack(FOOTER, self.file.read_at(size - end, end))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token-id shard")
        index = self.file.read_at(24 * self.documents, end - 24 * self.documents)
        self.doc_ids, self.ends, self.tokens = np.frombuffer(index, "<i8").reshape(3, -1)
        with fs.open_input_stream(f"{inner.rsplit('/', 1)[0]}/{name.hex()}.dictionary") as f:
            known = f.read()
        self.press = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(known))

    def ids(self, k: int) -> np.ndarray:
        """All ids of the k-th document, end id included; reads only its frame."""
        start = int(self.ends[k - 1]) if k else 0
        frame = self.file.read_at(int(self.ends[k]) - start, start)
        return np.frombuffer(self.press.decompress(frame), f"<u{self.width}").astype("<u4")


def read_token_files(spark: SparkSession, shards: list[dict]) -> DataFrame:
    """One row per stored document: doc_id, start (ids before it), n_tokens, ids_crc32."""
    rows, before = [], 0
    for s in shards:
        rows.append((s["path"], before))
        before += s["tokens"]
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not rows:
        return spark.createDataFrame([], schema)

    def read(batches):
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                shard = Shard(path)
                ends = start + np.cumsum(shard.tokens)
                ids = [None if d == NO_ID else int(d) for d in shard.doc_ids]
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, pa.int64()), pa.array(ends - shard.tokens), pa.array(shard.tokens),
                    pa.array([zlib.crc32(shard.ids(k).tobytes()) for k in range(shard.documents)], pa.int64()),
                ], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return spark.createDataFrame(rows, "path string, start long").repartition(len(rows)).mapInArrow(read, schema)


def token_file_digest(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token-id files and report what reading them back gives."""
    shards = write_token_files(
        read_table(spark, root, "documents"), work_path(spark, "token-files"), tokenizer_path("byte_bpe_50k.json")
    )
    return read_token_files(spark, shards)

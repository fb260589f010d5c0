"""Token ids in compressed files that open at any document.

Each document's ids (little-endian unsigned 32-bit) are compressed on their
own with a zstandard dictionary that all documents share, so that short
documents compress well and any one can be read without its neighbours. The
frames stand in blocks in ascending document order; a block carries the
dictionary's hash and the offsets of its frames. Blocks are rows of a Parquet
dataset: Spark commits and retries their tasks, on any file system, and a
filter on ``first_id`` and ``last_id`` finds the block of a document.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxlake.llm.byte_bpe import load_encoding
from wxlake.llm.columns import read_table, read_text
from wxlake.workspace import new_workspace

DICTIONARY_BYTES = 64 * 1024
BLOCK_BYTES = 1 << 20
BLOCK = ("shard int, block int, start_in_shard long, first_id long, last_id long, dictionary string, "
         "ids array<long>, n_tokens array<int>, offsets array<int>, frames binary")


def encode_ids(text: str | None, tokenizer_json: str, end_id: int) -> bytes:
    """A text's token ids and the end id; special strings in the text are encoded as such."""
    ids = load_encoding(tokenizer_json).encode(text or "", allowed_special="all")
    ids.append(end_id)
    return np.array(ids, "<u4").tobytes()


def train_dictionary(docs: DataFrame, tokenizer_json: str, end_id: int, sample_docs: int = 2000,
                     longest: int = 4000) -> bytes:
    """A dictionary from at most ``sample_docs`` short documents of up to ``longest`` bytes, picked by hash.

    Empty when there are too few. It affects only how small the files get.
    """
    share = min(1.0, 2 * sample_docs / max(1, docs.count()))
    drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000
    rows = docs.where(drawn & F.octet_length("text").between(1, longest)).limit(sample_docs).collect()
    samples = [encode_ids(r.text, tokenizer_json, end_id) for r in rows]
    if len(samples) < 20:
        return b""
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 8)
    return zstandard.train_dictionary(max(size, 1024), samples, k=512, d=8).as_bytes()


def _zstd_dictionary(raw: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(raw) if raw else None


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Encode every text, append ``end_id``, and write the files under the new folder ``folder``.

    Null and empty texts hold the end id alone. Rows without an id come first,
    repeated ids stay side by side, in the order of their texts. Other columns
    are not read.
    """
    spark = docs.sparkSession
    tokenizer_json = read_text(tokenizer_path)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    dictionary = train_dictionary(docs, tokenizer_json, end_id)
    digest = hashlib.sha256(dictionary).hexdigest()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3, dict_data=_zstd_dictionary(dictionary)).compress
        shard, block, start = TaskContext.get().partitionId(), 0, 0
        ids, sizes, offsets, frames = [], [], [0], []

        def packed() -> pa.RecordBatch:
            row = [shard, block, start, ids[0], ids[-1], digest, ids, sizes, offsets, b"".join(frames)]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()),
                     pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary()]
            names = [part.split()[0] for part in BLOCK.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column("id"), batch.column("text")):
                raw = encode_ids(text.as_py(), tokenizer_json, end_id)
                ids.append(doc_id.as_py())
                sizes.append(len(raw) // 4)
                frames.append(compress(raw))
                offsets.append(offsets[-1] + len(frames[-1]))
                if offsets[-1] >= BLOCK_BYTES:
                    yield packed()
                    block, start = block + 1, start + sum(sizes)
                    ids, sizes, offsets, frames = [], [], [0], []
        if ids:
            yield packed()

    ordered = docs.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(pack, BLOCK).write.option("compression", "none").parquet(f"{folder}/blocks")
    spark.createDataFrame([(digest, bytearray(dictionary))], "digest string, dictionary binary").coalesce(1) \
        .write.parquet(f"{folder}/dictionary")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (tokens before it), ``n_tokens``, ``tokens``.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(f"{folder}/dictionary").first()
    dictionary, digest = bytes(stored.dictionary), stored.digest
    blocks = spark.read.schema(BLOCK).parquet(f"{folder}/blocks")
    # One row per writing task, so the ordered sum and the broadcast stay small.
    ends = blocks.groupBy("shard").agg(F.max(F.col("start_in_shard") + F.aggregate(
        "n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("total"))
    bases = ends.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("base"))
    placed = blocks.join(F.broadcast(bases), "shard").withColumn("start", F.col("base") + F.col("start_in_shard"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(dict_data=_zstd_dictionary(dictionary)).decompress
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                if block["dictionary"] != digest:
                    raise ValueError(f"block {block['shard']}/{block['block']} was written with another dictionary")
                sizes, offsets, frames = block["n_tokens"], block["offsets"], block["frames"]
                first = block["start"] + np.concatenate([[0], np.cumsum(sizes[:-1], dtype=np.int64)]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(block["ids"], pa.int64()), pa.array(first, pa.int64()), pa.array(sizes, pa.int64()),
                    pa.array([decompress(frames[a:b]) for a, b in zip(offsets, offsets[1:])], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "tokens"])

    return placed.mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, tokens binary")


def run_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to token files, read them back, and return each one's place, length and checksum."""
    vocabulary = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    folder = new_workspace(spark, "tokens").path("token_files")
    write_token_files(read_table(spark, tables_dir, "documents"), vocabulary, folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))

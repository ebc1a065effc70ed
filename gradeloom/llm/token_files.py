"""Token files: a corpus stored as one range-coded stream of token ids in ``doc_id`` order.

The files form a Parquet table, so Spark commits them safely on any storage. Each row is a block of
whole documents: its ``part`` (the file number), its token ``offset`` within the part, its
``n_tokens``, the documents' ``doc_ids`` and ``lengths``, and the compressed ``block``.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.execution import compute_num_tasks
from gradeloom.llm.batches import slices_by_size
from gradeloom.llm.byte_pairs import LibraryEncoder
from gradeloom.llm.columns import text_or_empty
from gradeloom.llm.layout import assign_offsets
from gradeloom.llm.range_coder import CorruptBlockError, decode_block, encode_block
from gradeloom.llm.word_cache import ID_TYPE, broadcast_tokenizer
from gradeloom.operators.joins import join_lookup

SCHEMA = "part int, offset long, n_tokens long, doc_ids array<long>, lengths array<int>, block binary"
_MIN_PART_BYTES = 2 << 20


def _blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``block_bytes`` of text."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        sizes = pc.add(pc.binary_length(batch["text"]), 1)
        *full_blocks, remainder = (
            batch[rows] for rows in slices_by_size(sizes, block_bytes)
        )
        yield from full_blocks
        pending = [remainder]
    yield from pending


def _encode_part(
    batches: Iterator[pa.RecordBatch], load: Callable, end_id: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for docs in _blocks(batches, block_bytes):
        encoder = load()
        encoded = encoder.cache.encode(docs["text"])
        doc_offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], end_id)
        yield pa.record_batch(
            {
                "part": docs["part"][:1],
                "offset": [offset],
                "n_tokens": [len(ids)],
                "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
                "lengths": pa.ListArray.from_arrays(
                    [0, len(docs)], np.diff(doc_offsets) + 1
                ),
                "block": [encode_block(ids, max(encoder.size, end_id + 1))],
            }
        )
        offset += len(ids)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    block_bytes: int = 4 << 20,
    part_bytes: int = 32 << 20,
) -> None:
    """Encode every text without special tokens, append ``end_id``, and write new token files.

    A block holds about ``block_bytes`` of text and a file up to about ``part_bytes``. Null or
    empty text is encoded as just ``end_id``. Rows are sorted by ``doc_id`` (nulls first), then by
    text.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    num_partitions = compute_num_tasks(
        spark, total_bytes, min(_MIN_PART_BYTES, part_bytes), part_bytes
    )
    sorted_texts = texts.repartitionByRange(
        num_partitions, "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    load_encoder = broadcast_tokenizer(spark, tokenizer_path, LibraryEncoder)
    encode = partial(
        _encode_part, load=load_encoder, end_id=end_id, block_bytes=block_bytes
    )
    blocks = sorted_texts.withColumn("part", F.spark_partition_id()).mapInArrow(
        encode, SCHEMA
    )
    # Write one row group per block so readers can split a file and load one block at a time.
    blocks.write.option("parquet.block.row.count.limit", 1).parquet(
        path, compression="none"
    )


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns):
            ids = decode_block(block.as_py())
            doc_offsets = np.cumsum(np.r_[0, lengths.values.to_numpy()], dtype=np.int64)
            if doc_offsets[-1] != len(ids):
                raise CorruptBlockError("A block's documents do not add up to its ids.")
            byte_offsets = (doc_offsets * ID_TYPE.itemsize).astype(np.int32)
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                }
            )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read token files into one ``(doc_id, start, n_tokens, ids)`` row per document.

    ``start`` is the document's global token offset. ``ids`` holds its token ids, including the
    end id, as little-endian 32-bit integers. A corrupt block fails the read.
    """
    blocks = spark.read.schema(SCHEMA).parquet(path)
    part_sizes = blocks.groupBy(F.lit(0).alias("stream"), "part").agg(
        F.sum("n_tokens").alias("size")
    )
    part_offsets = assign_offsets(
        part_sizes, ["stream"], F.shiftright("part", 10), ["part"], F.col("size")
    ).rows
    with_offsets = join_lookup(
        blocks, part_offsets.selectExpr("part", "offset AS part_start"), ["part"]
    )
    return with_offsets.selectExpr(
        "part_start + offset", "doc_ids", "lengths", "block"
    ).mapInArrow(_decode_blocks, "doc_id long, start long, n_tokens long, ids binary")

"""Packing of documents into training sequences of a fixed token capacity."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import tokenizer, vocabulary_text
from quarry.llm.frames import key_type, staged
from quarry.session import read_table, ship_package

#: Pieces packed together.  Each chunk leaves about one sequence partly filled, whatever its size.
CHUNK = 16_384


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum-of-squares packing: a bin number and an offset for each length (1 to ``capacity``).

    Open bins are counted by the gap left in them.  Longest first, each item goes
    where the sum of the squared counts becomes smallest; a new bin is opened only
    when no open one has room.  Ties go to the smallest gap.
    """
    bins, at = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = np.zeros(capacity + 1, np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        gaps, left = count[size:capacity], count[: capacity - size].copy()
        if len(left):
            left[0] = -1  # a bin that becomes full leaves the count
        change = np.where(gaps > 0, left - gaps, np.iinfo(np.int64).max)
        if len(change) and gaps[k := int(change.argmin())] > 0:
            gap = size + k
            bin_ = open_bins[gap].pop()
            count[gap] -= 1
        else:
            gap, bin_ = capacity, opened
            opened += 1
        bins[i], at[i] = bin_, capacity - gap
        if gap > size:
            count[gap - size] += 1
            open_bins[gap - size].append(bin_)
    return bins, at


def cut_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = 1024, end_id: int = 2,
                  vocabulary: str | None = None, with_ids: bool = False) -> DataFrame:
    """Tokens of each document and an end token, as pieces of at most ``capacity`` tokens.

    Only longer documents are cut; then every piece but the first is full.  With
    ``with_ids`` the token ids come along as an array.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary_text(vocabulary))
    schema = (f"`{key}` {key_type(docs, key)}, piece int, start long, length long, ids_crc32 long"
              + ", ids array<int>" * with_ids)

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, at = tokenizer(shared.value).encode(batch.column(1).to_pylist())
            total = np.diff(at) + 1
            pieces = -(-total // capacity)
            owner = np.repeat(np.arange(len(total)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = total - (pieces - 1) * capacity
            start = np.where(piece == 0, 0, first[owner] + (piece - 1) * capacity)
            length = np.where(piece == 0, first[owner], capacity)
            stream = np.insert(ids, at[1:], end_id).astype("<u4")
            begin = (at[:-1] + np.arange(len(total)))[owner] + start
            raw = memoryview(stream).cast("B")
            crc = [zlib.crc32(raw[4 * b : 4 * (b + n)]) for b, n in zip(begin.tolist(), length.tolist())]
            columns = [batch.column(0).take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64())]
            if with_ids:
                cuts = np.append(begin, len(stream)).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(cuts), pa.array(stream.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, [key, "piece", "start", "length", "ids_crc32", *["ids"] * with_ids])

    return docs.select(key, text).mapInArrow(run, schema)


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = 1024, end_id: int = 2,
                   vocabulary: str | None = None, chunk: int = CHUNK) -> DataFrame:
    """Places every document in sequences of at most ``capacity`` tokens, as few as the packing finds.

    Returns a row for each piece: its document, place in the document, checksum
    of its ids, sequence and offset there.  Offsets have no gaps.  Pieces are
    dealt by hash into chunks that are packed on their own, so the work spreads
    over any number of tasks.  A null text is an empty document of one end
    token; repeated rows are packed each for itself.
    """
    pieces = staged(cut_documents(docs, key, text, capacity, end_id, vocabulary), "pieces")
    chunks = max(1, -(-pieces.count() // chunk))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema]

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in (key, "piece", "ids_crc32")])
        bins, at = pack_lengths(table["length"].to_numpy(), capacity)
        sequence = table["chunk"].to_numpy().astype(np.int64) << 32 | bins
        return table.drop_columns("chunk").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(at))

    return (pieces.withColumn("chunk", F.pmod(F.xxhash64(key, "piece", "ids_crc32"), F.lit(chunks)))
            .groupBy("chunk").applyInArrow(pack, ", ".join([*fields, "sequence_id long", "offset long"])))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, root, "documents"))

"""Token sequences in a shuffled, reproducible training order, stored as fixed-stride shards."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import tokenizer, vocabulary_text
from quarry.llm.frames import key_type
from quarry.llm.ragged import mix
from quarry.session import new_workspace, read_table, ship_package


def permuted(index: np.ndarray, size: int, key: int, rounds: int = 6) -> np.ndarray:
    """The slot of each index under a keyed permutation of ``range(size)``.

    A Feistel network permutes the next power of four; a value that lands
    outside the range walks on along its cycle until it is inside.
    """
    half = np.uint64(max(1, -(-(max(size, 2) - 1).bit_length() // 2)))
    low = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, rounds + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key % (1 << 64)))

    def step(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & low
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & low)
        return left << half | right

    slots = step(index.astype(np.uint64))
    while len(out := np.flatnonzero(slots >= np.uint64(size))):
        slots[out] = step(slots[out])
    return slots.astype(np.int64)


def write_training_order(docs: DataFrame, path: str, seed: int = 0, key: str = "doc_id", text: str = "text",
                         length: int = 1024, end_id: int = 2, shard_rows: int = 16_384,
                         vocabulary: str | None = None) -> DataFrame:
    """Writes all documents as token sequences in a random order fixed by ``seed``; returns the stored table.

    Documents, each with an end token, run on into sequences of ``length`` tokens;
    the last sequence of an input partition is filled up with end tokens.  Every
    sequence gets a slot; shard ``s`` holds the slots from ``s * shard_rows`` on,
    in order, each ``ids`` being ``length`` little-endian unsigned integers of 16
    bits (32 for larger vocabularies).  To resume at a slot, read from its shard.
    Each row lists the documents in it and has a checksum of ``ids``.

    Sequences are numbered in a first pass that only counts, so ``docs`` must come
    from stored files, whose partitions stay the same in both passes; a change in
    between is an error.  A null text is an empty document.  An empty table gives
    no sequence.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary_text(vocabulary))
    docs = docs.select(key, text)

    def count(batches):
        total = 0
        for batch in batches:
            total += int(tokenizer(shared.value).count(batch.column(1).to_pylist()).sum()) + batch.num_rows
        if total:
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "sequences": [-(-total // length)]})

    # one number for each input partition
    sizes = {r.part: r.sequences for r in docs.mapInArrow(count, "part long, sequences long").collect()}
    size = sum(sizes.values())
    first = dict(zip(sorted(sizes), np.cumsum([0, *(sizes[p] for p in sorted(sizes))]).tolist()))
    wide = spark.sparkContext.broadcast(first)
    schema = f"slot long, shard long, n_tokens int, doc_ids array<{key_type(docs, key)}>, ids binary"

    def fill(batches):
        part = TaskContext.get().partitionId()
        made, held, owners = 0, np.zeros(0, np.int32), pa.array([], pa.null())
        rest_owner = np.zeros(0, np.int64)
        width = "<u2" if len(tokenizer(shared.value).pair) + 256 < 65_000 else "<u4"

        def rows(stream, owner, names, n):
            slots = permuted(wide.value[part] + made + np.arange(n), size, seed)
            lists = []
            for i in range(n):
                o = owner[i * length : (i + 1) * length]
                lists.append(o[np.flatnonzero(np.diff(o, prepend=-1))])
            padded = np.full(n * length, end_id, width)
            padded[: len(stream)] = stream
            flat = np.concatenate(lists)
            at = np.cumsum([0, *map(len, lists)]).astype(np.int32)
            return pa.RecordBatch.from_arrays([
                pa.array(slots), pa.array(slots // shard_rows),
                pa.array(np.minimum(length, len(stream) - np.arange(n) * length), pa.int32()),
                pa.ListArray.from_arrays(pa.array(at), names.take(pa.array(flat))),
                pa.array([padded[i * length : (i + 1) * length].tobytes() for i in range(n)], pa.binary()),
            ], ["slot", "shard", "n_tokens", "doc_ids", "ids"])

        for batch in batches:
            if not batch.num_rows:
                continue
            ids, at = tokenizer(shared.value).encode(batch.column(1).to_pylist())
            stream = np.concatenate([held, np.insert(ids, at[1:], end_id)])
            names = pa.concat_arrays([owners, batch.column(0)]) if len(owners) else batch.column(0)
            owner = np.concatenate([rest_owner, len(owners) + np.repeat(np.arange(batch.num_rows), np.diff(at) + 1)])
            if n := len(stream) // length:
                yield rows(stream[: n * length], owner[: n * length], names, n)
                made += n
            held, left = stream[n * length :], owner[n * length :]
            used, rest_owner = np.unique(left, return_inverse=True)
            owners = names.take(pa.array(used))
        if len(held):
            yield rows(held, rest_owner, owners, 1)
            made += 1
        if made != sizes.get(part, 0):
            raise RuntimeError("the input's partitions changed between the two passes; store the documents first")

    shards = max(1, -(-size // shard_rows))
    (docs.mapInArrow(fill, schema)
     .repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("slot")
     .withColumn("ids_crc32", F.crc32("ids"))
     .write.option("compression", "zstd").partitionBy("shard").parquet(path))
    return spark.read.schema(f"{schema}, ids_crc32 long").parquet(path)


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as shuffled sequences of 1,024 tokens: the contents of each slot of the stored shards."""
    path = f"{new_workspace(spark, 'training-order')}/shards"
    stored = write_training_order(read_table(spark, root, "documents"), path, seed=17)
    return stored.select("slot", "shard", "n_tokens", "doc_ids", "ids_crc32")

"""Pack tokenized documents into fixed-length training sequences, splitting only documents that exceed that length.

Best-fit decreasing wastes almost no space (Ding et al., 2024) but is sequential. This module runs it in parallel
on partitions of bounded size and finalizes the nearly full bins. Underfull bins become the input items of further
best-fit rounds, which tree-merge the partitions until only one remains.
"""

from __future__ import annotations

import math
import os
import struct
from bisect import bisect_left, insort
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import AddedToken, Tokenizer

from ringsieve.session import spool

TOKENIZER_FILE = "word_bpe_49k.json"
MAX_SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0

PIECES_PER_BATCH = 256
TEXTS_PER_SPLIT = 1024
WORDS_PER_CALL = 256
WORD_CACHE_BYTES = 24 << 20

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def packing_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Build a plan that packs all documents into as few 2,048-token training sequences as possible.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. The plan stores a checksum instead of the token ids to avoid shuffling tokens. To build the
    sequences themselves, pass the pieces with their ids to :func:`pack_pieces` and :func:`assemble_sequences`.
    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = tokenize_and_split(
        documents, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    plan = pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    if output_dir is None:
        return plan
    plan.write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (packed little-endian uint32).
    A null or empty text yields one piece containing only ``eos_id``. Rows with a null or duplicate id are processed
    like any other row. Other columns are ignored regardless of name, and empty input yields no pieces.
    The tokenizer must discard whitespace, because each distinct word is encoded once and cached.
    """
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    if (
        tokenizer.encode("one two\nthree").ids
        != tokenizer.encode(["one", "two", "three"], is_pretokenized=True).ids
    ):
        raise ValueError(
            f"{tokenizer_file} encodes white space, so its words cannot be encoded separately"
        )
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer.to_str()}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each Python worker loads a broadcast once, so an encoder cached on it is reused across the worker's tasks
        # and freed with the broadcast.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = _CachedWordEncoder(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        eos_bytes = struct.pack("<I", eos_id)
        for batch in batches:
            pieces = []
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                ids += eos_bytes
                for piece_idx, start in enumerate(range(0, len(ids) // 4, capacity)):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    pieces.append(
                        dict(
                            zip(
                                _PIECE_SCHEMA.names,
                                (doc_id, piece_idx, start, len(piece) // 4, piece),
                            )
                        )
                    )
                if len(pieces) >= PIECES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(pieces, _PIECE_SCHEMA)
                    pieces = []
            yield pa.RecordBatch.from_pylist(pieces, _PIECE_SCHEMA)

    texts = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    return texts.mapInArrow(tokenize_batches, from_arrow_schema(_PIECE_SCHEMA))


class _CachedWordEncoder:
    """Word-by-word text encoder that caches the token ids of about ``WORD_CACHE_BYTES`` of words.

    Uncached words are tokenized in batches, joined by newlines. The newline is registered as a special token
    to mark where each word ends.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the token ids of each text as packed little-endian uint32."""
        offsets, chunks = [], []
        for start in range(0, len(texts), TEXTS_PER_SPLIT):
            word_lists = pc.ascii_split_whitespace(
                texts.slice(start, TEXTS_PER_SPLIT).cast(pa.string())
            )
            offsets.append(word_lists.offsets)
            chunks.append(word_lists.flatten().dictionary_encode())
        chunks = pa.chunked_array(chunks).unify_dictionaries().chunks
        cache_indices = self._number(chunks[0].dictionary)
        # Arrow would otherwise retain the memory of the freed hash tables for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        for chunk_offsets, words in zip(offsets, chunks):
            for text_indices in pa.ListArray.from_arrays(
                chunk_offsets, cache_indices.take(words.indices)
            ):
                yield self.ids.take(text_indices.values).values.to_numpy().astype(
                    "<u4"
                ).tobytes()

    def _number(self, words: pa.Array) -> pa.Array:
        """Return the index in ``self.ids`` of each of the distinct ``words``, caching any that are missing."""
        if self.words.nbytes > WORD_CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            self.words, self.ids = (
                self.words[: len(self.words) // 2],
                self.ids[: len(self.ids) // 2],
            )
        matches = pc.index_in(self.words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        if len(misses):
            self._learn(words.take(misses))
        return pa.array(cache_indices)

    def _learn(self, words: pa.Array) -> None:
        chunks = pc.binary_join(
            pa.ListArray.from_arrays(
                [*range(0, len(words), WORDS_PER_CALL), len(words)], words
            ),
            "\n",
        )
        encodings = (
            self.tokenizer.encode_batch_fast([f"{chunk}\n"], add_special_tokens=False)
            for chunk in chunks
        )
        ids = np.concatenate(
            [np.array(encoding.ids, np.uint32) for (encoding,) in encodings]
        )
        ends = np.flatnonzero(ids == self.tokenizer.token_to_id("\n"))
        ids_per_word = pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )
        self.words, self.ids = pa.concat_arrays([self.words, words]), pa.concat_arrays(
            [self.ids, ids_per_word]
        )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    *,
    partition_items: int = 32_768,
    fan_in: int = 16,
    nearly_full: float = 0.99,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` for its ``length`` tokens, with no gaps between pieces.

    Lengths must be between 1 and ``capacity``. Existing ``sequence_id`` and ``offset`` columns are replaced, and all
    others are preserved. A bin is final once its fill ratio reaches ``nearly_full``; other bins stay open until
    the last round.

    A first-round task packs about ``partition_items`` items, and later tasks pack at most ``fan_in`` bins per fill
    level. This is as effective as merging all bins: best fit leaves at most one half-empty bin per partition, and
    fuller bins cannot be merged with each other, so at most ``fan_in`` bins of the same fill level can change.
    The rest are deferred to the next round.
    """
    # The rounds shuffle only item ids and lengths. The full rows, which may contain tokens, are joined back at the end.
    row = F.struct(pieces.drop("sequence_id", "offset").columns)
    indexed = spool(
        pieces.select(
            row.alias("row"), "length", F.monotonically_increasing_id().alias("item")
        )
    )
    num_partitions = max(math.ceil(indexed.count() / partition_items), 1)

    def pack_partition(items: pa.Table) -> pa.Table:
        items = items.sort_by("item")
        bins, offsets, fills = best_fit_decreasing(
            items["length"].to_pylist(), capacity
        )
        for name, values in (("bin", bins), ("offset", offsets), ("fill", fills[bins])):
            items = items.append_column(name, pa.array(values))
        return items

    def pack_round(items: DataFrame, partition_offset: int) -> DataFrame:
        schema = items.withColumns(
            {name: F.lit(None).cast("long") for name in ("bin", "offset", "fill")}
        ).schema
        packed = items.groupBy("partition").applyInArrow(pack_partition, schema)
        return spool(
            packed.withColumn(
                "bin",
                F.shiftleft(F.col("partition") + partition_offset, 32) + F.col("bin"),
            )
        )

    partition_id = F.pmod(F.xxhash64("item"), F.lit(num_partitions))
    first_round = pack_round(
        indexed.select("item", "length", partition_id.alias("partition")), 0
    )

    # Maps each repacked bin to the latest bin that contains it, and to its offset within that bin.
    bin_mapping = pieces.sparkSession.range(0).select(
        *[F.col("id").alias(name) for name in ("bin", "target", "shift")]
    )
    is_underfull_bin = (F.col("offset") == 0) & (F.col("fill") < nearly_full * capacity)
    item_columns = [
        F.col("bin").alias("item"),
        F.col("fill").alias("length"),
        "partition",
    ]
    underfull, partition_offset = (
        first_round.where(is_underfull_bin).select(item_columns),
        num_partitions,
    )
    while num_partitions > 1:
        underfull = underfull.withColumn(
            "partition", F.floor(F.col("partition") / fan_in)
        )
        fill_window = Window.partitionBy("partition", "length").orderBy("item")
        to_repack = underfull.withColumn(
            "place", F.row_number().over(fill_window)
        ).where(F.col("place") <= fan_in)
        packed, num_partitions = pack_round(
            to_repack.drop("place"), partition_offset
        ), math.ceil(num_partitions / fan_in)
        partition_offset += num_partitions
        deferred = underfull.join(packed, "item", "left_anti")
        underfull = deferred.unionByName(
            packed.where(is_underfull_bin).select(item_columns)
        )

        merged = packed.select(
            F.col("item").alias("target"), F.col("bin").alias("merged_into"), "offset"
        )
        updated_mapping = bin_mapping.join(merged, "target", "left").select(
            "bin",
            F.coalesce("merged_into", "target").alias("target"),
            (F.col("shift") + F.coalesce("offset", F.lit(0))).alias("shift"),
        )
        bin_mapping = updated_mapping.unionByName(merged.toDF("bin", "target", "shift"))

    assignments = first_round.join(bin_mapping, "bin", "left").select(
        "item",
        F.coalesce("target", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
    return indexed.join(assignments.hint("shuffle_hash"), "item").select(
        "row.*", "sequence_id", "offset"
    )


def best_fit_decreasing(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each item, longest first, to the fullest bin that can hold it.

    Returns the bin and offset of each item, and the fill level of each bin.
    """
    bins = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    fills: list[int] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        if not 0 < lengths[item] <= capacity:
            raise ValueError(
                f"a piece of {lengths[item]} tokens cannot be packed into sequences of {capacity}"
            )
        best_fit_idx = bisect_left(open_bins, (lengths[item], 0))
        if best_fit_idx < len(open_bins):
            _, bin_id = open_bins.pop(best_fit_idx)
        else:
            bin_id = len(fills)
            fills.append(0)
        bins[item], offsets[item] = bin_id, fills[bin_id]
        fills[bin_id] += lengths[item]
        if fills[bin_id] < capacity:
            insort(open_bins, (capacity - fills[bin_id], bin_id))
    return bins, offsets, np.array(fills, np.int64)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and the start ``offsets`` of its pieces."""
    parts = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    return parts.select(
        "sequence_id",
        F.aggregate(
            "parts", F.lit(b""), lambda acc, part: F.concat(acc, part["ids"])
        ).alias("ids"),
        F.col("parts.offset").alias("offsets"),
    )

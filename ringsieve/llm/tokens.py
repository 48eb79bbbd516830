"""Byte-level BPE: encoding and decoding whole texts, and keeping token counts up to date under edits.

Vocabularies are ``.tiktoken`` rank files. They are read on the driver and broadcast, so executors need no copy.
Token ids travel as one binary value per text, four little-endian bytes each, which is how trainers map them.
"""

from __future__ import annotations

import base64
import os
import re
import struct
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringsieve.llm.secret_scan import REDACTION_PLACEHOLDER, find_secrets, merge_spans

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The pre-token pattern that belongs to the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Places at which that pattern ends a pre-token whatever stands further left or right.
SAFE_BOUNDARY_PATTERN = r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=\S)(?=\s)"

LEAF_CHARS = 256
SLICE_ROWS = 256
MAX_CACHE_ENTRIES = 1_000_000
MAX_CACHE_KEY_CHARS = 64
# Beyond this length a single pre-token can exhaust tiktoken's backtracking stack.
MAX_TIKTOKEN_LEAF_LENGTH = 10_000


def token_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Encode every document and decode it again, to audit a tokenizer before a corpus is stored as ids.

    Returns ``doc_id``, ``n_tokens`` and the SHA-256 of the ids and of the decoded bytes, for every row, repeated or
    not. A null text counts as empty, a long one is encoded whole, and an empty table gives no rows.
    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    ranks = read_ranks(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))

    digests = decode_ids(encode_texts(documents, ranks), ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

    if output_dir is None:
        return digests
    digests.write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    further_edits: Column | None = None,
) -> DataFrame:
    """Count every document's tokens as it is and once it is edited, without encoding it twice.

    Secrets are redacted first. Then come the ``further_edits``, an expression over ``doc_id`` and the original
    ``text`` that gives an array of edits as :func:`apply_edits` takes them.
    Returns ``doc_id``, ``n_tokens``, ``n_edits``, ``n_tokens_edited`` and ``reencoded_chars``.
    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    ranks = read_ranks(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))

    # The last secret is replaced first, so that the positions of the others stay valid.
    redactions = F.transform(
        F.reverse(merge_spans(find_secrets(F.col("text")))),
        lambda region: region.withField("replacement", F.lit(REDACTION_PLACEHOLDER)),
    )
    edits = (
        redactions
        if further_edits is None
        else F.concat(redactions, F.coalesce(further_edits, F.array()))
    )
    trees = build_token_trees(documents, ranks).withColumns(
        {"edits": edits, "unedited": F.col("n_tokens")}
    )
    counts = apply_edits(trees, ranks).select(
        "doc_id",
        F.col("unedited").alias("n_tokens"),
        F.size("edits").alias("n_edits"),
        F.col("n_tokens").alias("n_tokens_edited"),
        "reencoded_chars",
    )

    if output_dir is None:
        return counts
    counts.write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """The tokens of a rank file with their ranks, which are also their ids."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _find_unicode_mismatches(category: str) -> str:
    """The ranges of characters of which only one of ``regex`` and tiktoken says that they are of a Unicode category."""
    everything = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    pattern = rf"\p{{{category}}}"
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={}
    )
    disputed = set(probe.decode(probe.encode_ordinary(everything))) ^ set(
        regex.findall(pattern, everything)
    )
    codes = np.array(sorted(map(ord, disputed)))
    runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1) if disputed else []
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)


_UNICODE_MISMATCHES = {
    category: _find_unicode_mismatches(category) for category in "LN"
}


def compile_tiktoken_pattern(pattern: str) -> regex.Pattern:
    """``pattern`` with the letters and numbers of tiktoken, whose version of Unicode need not be that of ``regex``."""
    for category in filter(_UNICODE_MISMATCHES.get, _UNICODE_MISMATCHES):
        pattern = re.sub(
            rf"\\[pP]\{{{category}\}}",
            rf"[\g<0>~~[{_UNICODE_MISMATCHES[category]}]]",
            pattern,
        )
    return regex.compile(pattern, regex.VERSION1)


_SAFE_BOUNDARY_REGEX = compile_tiktoken_pattern(SAFE_BOUNDARY_PATTERN)


def make_pre_tokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Splits texts into pre-tokens as tiktoken does. Those without a disputed character take the quicker pattern."""
    plain = regex.compile(pattern)
    pinned = compile_tiktoken_pattern(pattern)
    if not (disputed := "".join(_UNICODE_MISMATCHES.values())):
        return plain.findall
    has_disputed = re.compile(
        f"[{min(disputed.replace('-', ''))}-{max(disputed)}](?<=[{disputed}])"
    ).search
    return lambda text: (
        plain if text.isascii() or not has_disputed(text) else pinned
    ).findall(text)


def encode_texts(
    documents: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Replace ``text`` by its token ``ids``; each match of ``pattern`` is encoded on its own.

    A null text has no ids, like an empty one, and special tokens are ordinary text. Every row is encoded
    independently and whole, however long, and keeps its other columns; an existing ``ids`` column is replaced.
    An empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast({"ranks": dict(ranks)})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A Python worker loads a broadcast once, so an encoder kept there serves all its tasks and is freed with it.
        if "encoder" not in shared.value:
            shared.value["encoder"] = PreTokenEncoder(shared.value["ranks"])
        ids_of = shared.value["encoder"].__getitem__
        split = make_pre_tokenizer(pattern)
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                ids = [
                    b"".join(map(ids_of, split(text or "")))
                    for text in part["text"].to_pylist()
                ]
                yield part.append_column(
                    "ids", pa.array(ids, pa.binary())
                ).drop_columns("text")

    texts = documents.drop("ids")
    return texts.mapInArrow(
        encode, texts.drop("text").withColumn("ids", F.lit(None).cast("binary")).schema
    )


def decode_ids(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, in place of any column of that name.

    They stay bytes because a slice of ids may end inside a character. Null ids decode to no bytes,
    and ids of which one is not in the vocabulary decode to null.
    """
    shared_ranks = encoded.sparkSession.sparkContext.broadcast(dict(ranks))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_of = {rank: token for token, rank in shared_ranks.value.items()}
        unknown = max(token_of) + 1
        tokens = pa.array(
            [token_of.get(rank) for rank in range(unknown + 1)], pa.binary()
        )
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                rows = [ids or b"" for ids in part["ids"].to_pylist()]
                flat = np.minimum(np.frombuffer(b"".join(rows), "<u4"), unknown)
                offsets = np.cumsum([0, *map(len, rows)]) // 4
                pieces = pa.ListArray.from_arrays(offsets, tokens.take(flat))
                yield part.append_column("decoded", pc.binary_join(pieces, b""))

    source = encoded.drop("decoded")
    return source.mapInArrow(
        decode, source.withColumn("decoded", F.lit(None).cast("binary")).schema
    )


class PreTokenEncoder(dict):
    """Maps a pre-token to its packed ids, merging on first sight and remembering a bounded number of results.

    The parts of a pre-token form a linked list. A rank queue holds, in one bucket per rank, the positions at
    which two parts would merge. A two-level bitmap marks the buckets in use, so two find-first-set steps give
    the next rank and the list is never rescanned: a pre-token of a million bytes takes seconds, not hours.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks
        # Merging drains the queue, so all pre-tokens can use the same one.
        self.buckets: list[list[int]] = [[] for _ in range(max(ranks.values()) + 1)]
        self.bitmap = [0] * (len(self.buckets) // 256 + 1)

    def __missing__(self, pre_token: str) -> bytes:
        data = pre_token.encode()
        ids = [self.ranks[data]] if data in self.ranks else self.merge(data)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(pre_token) <= MAX_CACHE_KEY_CHARS:
            if len(self) == MAX_CACHE_ENTRIES:
                self.clear()
            self[pre_token] = packed
        return packed

    def merge(self, data: bytes) -> list[int]:
        """Merge neighbouring parts, lowest rank first and leftmost among equals, until no pair is a token."""
        rank_of = self.ranks.get
        buckets = self.buckets
        bitmap = self.bitmap
        size = len(data)
        following = list(range(1, size + 2))
        preceding = list(range(-1, size))
        pair_rank: list[int | None] = [None] * size
        summary = 0
        changed: Sequence[int] = range(size - 1)
        while True:
            for start in changed:
                end = following[following[start]]
                rank = pair_rank[start] = (
                    rank_of(data[start:end]) if end <= size else None
                )
                if rank is not None:
                    heappush(buckets[rank], start)
                    bitmap[rank >> 8] |= 1 << (rank & 255)
                    summary |= 1 << (rank >> 8)
            if not summary:
                break

            first_word = summary & -summary
            word = first_word.bit_length() - 1
            bits = bitmap[word]
            first_bit = bits & -bits
            rank = (word << 8) + first_bit.bit_length() - 1
            start = heappop(buckets[rank])
            if not buckets[rank]:
                bitmap[word] = bits ^ first_bit
                if bits == first_bit:
                    summary ^= first_word

            if pair_rank[start] == rank:
                absorbed = following[start]
                end = following[start] = following[absorbed]
                preceding[end] = start
                pair_rank[absorbed] = None
                changed = (preceding[start], start) if start else (start,)
            else:
                # The entry is stale: one of its two parts has merged since it was queued.
                changed = ()

        ids, start = [], 0
        while start < size:
            ids.append(rank_of(data[start : following[start]]))
            start = following[start]
        return ids


def _make_leaf_encoder(ranks: Mapping[bytes, int]) -> Callable[[str], Sequence[int]]:
    """Encodes with tiktoken, but gives the same ids by the rank queue where a leaf holds a very long pre-token."""
    library = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(leaf: str) -> Sequence[int]:
        if len(leaf) <= MAX_TIKTOKEN_LEAF_LENGTH:
            return library.encode_ordinary(leaf)
        return np.frombuffer(
            b"".join(
                map(
                    PreTokenEncoder(ranks).__getitem__,
                    make_pre_tokenizer(SPLIT_PATTERN)(leaf),
                )
            ),
            "<u4",
        )

    return encode


def build_token_trees(
    documents: DataFrame, ranks: Mapping[bytes, int], leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Add ``n_tokens`` and the segment tree (``char_sums``, ``token_sums``) with which edits are counted.

    The result can be stored and passed to :func:`apply_edits` at any later time. A null ``text`` counts
    as empty. Rows are independent and keep their other columns; columns with the new names are replaced.
    Texts of any length are counted whole, and an empty table gives an empty result.
    """
    shared_ranks = documents.sparkSession.sparkContext.broadcast(dict(ranks))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _make_leaf_encoder(shared_ranks.value)
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                trees = [
                    TokenTree(text or "", encode, leaf_chars)
                    for text in part["text"].to_pylist()
                ]
                yield _with_trees(part, trees)

    sums = F.lit(None).cast("array<int>")
    blank = documents.withColumns(
        {"n_tokens": F.lit(None).cast("long"), "char_sums": sums, "token_sums": sums}
    )
    return blank.mapInArrow(build, blank.schema)


def apply_edits(
    trees: DataFrame, ranks: Mapping[bytes, int], leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Apply each row's ``edits`` to its ``text``, tree and ``n_tokens``, and add the ``reencoded_chars`` it took.

    ``edits`` is an array of ``(start, end, replacement)`` in code points, ``end`` exclusive; each refers to the
    text that the one before left. Positions are clamped to the text, and an ``end`` before ``start`` inserts.
    A null replacement deletes. A null array, edit or position changes nothing. A null text comes back empty.
    Rows are independent and keep their other columns. Texts may have any length, and an empty table gives no rows.
    """
    shared_ranks = trees.sparkSession.sparkContext.broadcast(dict(ranks))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _make_leaf_encoder(shared_ranks.value)
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                part, edited = batch.slice(first, SLICE_ROWS), []
                for row in part.select(
                    ["text", "char_sums", "token_sums", "edits"]
                ).to_pylist():
                    sums = row["char_sums"], row["token_sums"]
                    tree = TokenTree(row["text"] or "", encode, leaf_chars, sums)
                    for change in row["edits"] or ():
                        if (
                            change
                            and change["start"] is not None
                            and change["end"] is not None
                        ):
                            tree.replace(
                                change["start"],
                                change["end"],
                                change["replacement"] or "",
                            )
                    edited.append(tree)
                texts = [tree.text for tree in edited]
                work = [tree.encoded_chars for tree in edited]
                yield _with_trees(part, edited, text=texts, reencoded_chars=work)

    blank = trees.withColumn("reencoded_chars", F.lit(None).cast("long"))
    return blank.mapInArrow(edit, blank.schema)


def _with_trees(
    batch: pa.RecordBatch, trees: list[TokenTree], **values: list
) -> pa.RecordBatch:
    """``batch`` with its tree columns, and those named in ``values``, filled in."""
    values["n_tokens"] = [tree.token_sums[1] for tree in trees]
    values["char_sums"] = [tree.char_sums for tree in trees]
    values["token_sums"] = [tree.token_sums for tree in trees]
    return pa.record_batch(
        [values.get(name, batch[name]) for name in batch.schema.names],
        schema=batch.schema,
    )


class TokenTree:
    """A segment tree over one text, whose leaves are runs of whole pre-tokens of about ``leaf_chars`` characters.

    Node 1 is the root, and node ``n`` has the children ``2n`` and ``2n + 1``. Every node holds the number of
    characters and of tokens below it. Leaves end at firm boundaries, so each encodes alone as it does in the text.
    """

    def __init__(
        self,
        text: str,
        encode: Callable[[str], Sequence[int]],
        leaf_chars: int = LEAF_CHARS,
        sums: tuple[list[int], list[int]] | None = None,
    ) -> None:
        self.text = text
        self.encode = encode
        self.leaf_chars = leaf_chars
        self.encoded_chars = 0
        self.char_sums, self.token_sums = sums or self._sum_up(self._measure(text))

    def replace(self, start: int, end: int, replacement: str) -> None:
        """Replace ``text[start:end]``, encoding only the leaves that hold it and one character on either side.

        The characters at the outer boundaries of those leaves do not change, so the boundaries stay firm.
        """
        start = min(max(start, 0), len(self.text))
        end = min(max(end, start), len(self.text))
        first, region_start = self._leaf_at(max(start - 1, 0))
        last, last_start = self._leaf_at(max(min(end, len(self.text) - 1), 0))
        region_end = (
            last_start + self.char_sums[last] + len(replacement) - (end - start)
        )
        self.text = self.text[:start] + replacement + self.text[end:]
        leaves = self._measure(self.text[region_start:region_end])

        spare = last - first + 1 - len(leaves)
        if spare < 0:
            nodes = list(zip(self.char_sums, self.token_sums))
            grown = nodes[len(nodes) // 2 : first] + leaves + nodes[last + 1 :]
            self.char_sums, self.token_sums = self._sum_up(
                [leaf for leaf in grown if leaf[0]]
            )
            return
        for node, leaf in enumerate(leaves + [(0, 0)] * spare, first):
            self.char_sums[node], self.token_sums[node] = leaf
        while first > 1:
            first, last = first // 2, last // 2
            for sums in (self.char_sums, self.token_sums):
                for node in range(first, last + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds the character at ``position``, and the position at which that leaf starts."""
        node, start = 1, 0
        while 2 * node < len(self.char_sums):
            node *= 2
            if position >= start + self.char_sums[node]:
                start += self.char_sums[node]
                node += 1
        return node, start

    def _measure(self, region: str) -> list[tuple[int, int]]:
        """Cut ``region`` into leaves and count the characters and tokens of each; a short rest joins the last."""
        leaves, start = [], 0
        while start < len(region):
            boundary = _SAFE_BOUNDARY_REGEX.search(region, start + self.leaf_chars)
            end = boundary.start() if boundary else len(region)
            if len(region) - end < self.leaf_chars // 2:
                end = len(region)
            leaves.append((end - start, len(self.encode(region[start:end]))))
            start = end
        self.encoded_chars += len(region)
        return leaves

    @staticmethod
    def _sum_up(leaves: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
        """The character and token sums of a complete tree over ``leaves``, padded with empty ones."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        chars, tokens = map(
            list, zip(*[(0, 0)] * width, *leaves, *[(0, 0)] * (width - len(leaves)))
        )
        for node in range(width - 1, 0, -1):
            chars[node] = chars[2 * node] + chars[2 * node + 1]
            tokens[node] = tokens[2 * node] + tokens[2 * node + 1]
        return chars, tokens

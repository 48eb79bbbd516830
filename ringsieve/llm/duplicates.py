"""Detect exact and near-duplicate documents. Neither job shuffles the document text."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ringsieve.operators.components import connected_components
from ringsieve.operators.joins import broadcast_if_small, lookup
from ringsieve.session import spool

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SHINGLE_SEED = 42

# The generator polynomial of the perfect binary Golay code, with 12 index bits in each 23-bit codeword.
GOLAY_POLYNOMIAL = 0b110001110101
# (bit offset, width) of each of the three fingerprint segments.
FINGERPRINT_SEGMENTS = ((0, 21), (21, 21), (42, 22))

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group documents with identical text and mark the one with the largest id in each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and, for auditing, ``text_sha256``.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")

    with_checksum = documents.select(
        "doc_id",
        "text",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"),
    )
    groups = group_exact_duplicates(with_checksum).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )

    if output_dir is None:
        return groups
    groups.write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def near_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group documents into connected components, linking SimHash fingerprints within Hamming distance 4.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the component.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")

    groups = group_near_duplicates(documents.select("doc_id", "text")).select(
        "doc_id", "fingerprint", "component_id"
    )

    if output_dir is None:
        return groups
    groups.write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def group_exact_duplicates(
    documents: DataFrame, prefix_bytes: int = 64, filter_words: int = 1 << 20
) -> DataFrame:
    """Replace ``text`` with ``keep_id``, ``group_size`` and ``kept``, keeping the largest ``doc_id`` per text.

    Candidates are pruned in stages: by length, then by a hash of the first ``prefix_bytes`` bytes. Only the remaining
    candidates are hashed in full, regardless of length. Each stage filters with a broadcast bitmap of at most
    ``filter_words`` 64-bit words. A false positive only costs an unnecessary hash.

    Null text is treated as empty, and null ids sort lowest. Exactly one row per group is marked ``kept``, even
    among fully duplicated rows. Other columns are passed through unless their names collide with the new ones.
    Empty input returns no rows.
    """
    passthrough = F.struct(
        documents.drop("text", "keep_id", "group_size", "kept").columns
    ).alias("row")
    content = F.coalesce("text", F.lit("")).cast("binary").alias("content")
    texts = documents.select(passthrough, content, F.lit(True).alias("survives"))
    length = F.length("content")
    prefix = F.substring("content", 1, prefix_bytes)
    for signature in (F.xxhash64(length), F.xxhash64(length, prefix)):
        texts = _refine_duplicate_candidates(texts, signature, filter_words)
    hashed = spool(
        texts.select(
            "row",
            F.struct(
                "row.doc_id", F.monotonically_increasing_id().alias("row_number")
            ).alias("precedence"),
            F.when(F.col("survives"), F.unhex(F.sha2("content", 256))).alias("digest"),
        )
    )

    candidates = hashed.filter(F.col("digest").isNotNull())
    groups = candidates.groupBy("digest").agg(
        F.max("precedence").alias("keeper"), F.count("*").alias("group_size")
    )
    unique_rows = hashed.filter(F.col("digest").isNull()).withColumns(
        {"keeper": F.col("precedence"), "group_size": F.lit(1)}
    )
    return (
        lookup(candidates, groups, "digest", "inner")
        .unionByName(unique_rows)
        .select(
            "row.*",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("precedence") == F.col("keeper")).alias("kept"),
        )
    )


def _refine_duplicate_candidates(
    texts: DataFrame, signature: Column, filter_words: int
) -> DataFrame:
    """Clear ``survives`` for candidates whose ``signature`` hash is unique. Only remaining candidates are hashed."""
    word_index = F.pmod(F.shiftright("outline", 6), F.lit(filter_words))
    bit_index = F.col("outline").bitwiseAND(63).cast("int")
    duplicate_signatures = (
        texts.filter("survives")
        .groupBy(signature.alias("outline"))
        .count()
        .filter(F.col("count") > 1)
    )
    bitmap = duplicate_signatures.groupBy(word_index.alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)).alias(
            "bits"
        )
    )
    return (
        texts.withColumn("outline", F.when(F.col("survives"), signature))
        .withColumn("word", word_index)
        .join(F.broadcast(spool(bitmap)), "word", "left")
        .select(
            "row",
            "content",
            F.bit_get("bits", bit_index).eqNullSafe(1).alias("survives"),
        )
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Replace ``text`` with its SimHash ``fingerprint`` and its group's ``component_id`` and ``component``.

    Groups are the connected components formed by linking fingerprints within Hamming distance ``max_distance``.
    ``component_id`` is the group's smallest ``doc_id`` (null if it has none), ``component`` its smallest fingerprint.
    Null texts and texts without words have fingerprint 0. All rows are returned, including duplicates, and other
    columns are passed through unless their names collide with the new ones. Long texts are not truncated. Empty
    input returns no rows.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    passthrough = F.struct(
        documents.drop("text", "fingerprint", "component", "component_id").columns
    ).alias("row")
    fingerprinted = spool(
        documents.select(
            passthrough, simhash_udf(F.col("text").cast("binary")).alias("bits")
        )
    )
    distinct_fingerprints = spool(
        fingerprinted.groupBy("bits").agg(F.min("row.doc_id").alias("first_id"))
    )

    edges = link_fingerprints(distinct_fingerprints.select("bits"), max_distance)
    components = connected_components(
        edges.select(
            *[
                F.printf(F.lit("%016x"), endpoint).alias(endpoint)
                for endpoint in edges.columns
            ]
        )
    )
    members = (
        distinct_fingerprints.withColumn(
            "fingerprint", F.printf(F.lit("%016x"), "bits")
        )
        .join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    fingerprint_components = lookup(members, component_ids, "component", "inner")
    return lookup(fingerprinted, fingerprint_components, "bits", "inner").select(
        "row.*", "fingerprint", "component_id", "component"
    )


def drop_simhash_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Deduplicate documents to exactly one row per :func:`group_near_duplicates` group, preserving all columns.

    Keeps the row with the smallest ``doc_id``. A row with a null id is kept only if every id in its group is null.
    If the keys to drop are small enough to broadcast, text is shuffled only for rows with the same id and text.
    """
    row_key = F.struct(
        F.col("doc_id").isNull().alias("lacks_id"),
        "doc_id",
        F.xxhash64("text").alias("version"),
    )
    keyed_texts = documents.select("doc_id", "text", row_key.alias("identity"))
    members = spool(
        group_near_duplicates(keyed_texts, shingle_words, max_distance)
        .groupBy("component", "identity")
        .count()
    )
    representatives = members.groupBy("component").agg(
        F.min("identity").alias("keeper"), F.sum("count").alias("rows")
    )
    duplicate_keys = spool(
        lookup(members, representatives.filter(F.col("rows") > 1), "component", "inner")
        .select(
            "identity",
            "count",
            (F.col("identity") == F.col("keeper")).alias("is_keeper"),
        )
        .filter(~F.col("is_keeper") | (F.col("count") > 1))
    )
    keyed_rows = documents.select(row_key.alias("identity"), F.struct("*").alias("row"))
    unique_rows = keyed_rows.join(
        broadcast_if_small(duplicate_keys), "identity", "left_anti"
    )
    rows_to_deduplicate = keyed_rows.join(
        broadcast_if_small(duplicate_keys.filter("is_keeper")), "identity", "left_semi"
    )
    return unique_rows.union(rows_to_deduplicate.dropDuplicates(["identity"])).select(
        "row.*"
    )


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text's word shingles as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingle hashes. Only A-Z are lowercased, and words are split
    on ASCII whitespace only. A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    rows_per_strip: int = 1024,
) -> DataFrame:
    """Return ``(src, dst)`` edges that connect the distinct ``bits`` values within Hamming distance ``max_distance``.

    Fingerprints are bucketed by their :func:`golay_keys`, and candidate pairs are verified within each bucket. To
    handle skew, a hot key is salted into strips of about ``rows_per_strip`` rows, and each pair of strips is compared
    in its own tile. Hot keys are detected by sampling, which affects only where pairs are compared, not which ones.
    Tasks emit only spanning edges, which yield the same connected components as the full set of matching pairs.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"the Golay keys cover distances of 0 to {MAX_HAMMING_DISTANCE} bits"
        )

    def explode_golay_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        corrections = build_golay_correction_table()
        for batch in batches:
            for offset in range(0, batch.num_rows, 1024):
                bits = batch["bits"].slice(offset, 1024).to_numpy()
                row_indices, keys = golay_keys(bits, corrections)
                yield pa.record_batch({"key": keys, "bits": bits[row_indices]})

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = bits = np.empty(0, np.int64)
        for batch in batches:
            tiles = np.append(tiles, batch["tile"].to_numpy())
            bits = np.append(bits, batch["bits"].to_numpy())
            last_tile_start = np.searchsorted(tiles, tiles[-1])
            yield _build_spanning_edges(
                tiles[:last_tile_start], bits[:last_tile_start], max_distance
            )
            tiles = tiles[last_tile_start:]
            bits = bits[last_tile_start:]
        yield _build_spanning_edges(tiles, bits, max_distance)

    samples_per_strip = min(16, rows_per_strip)
    hot_keys = spool(
        fingerprints.sample(samples_per_strip / rows_per_strip, seed=0)
        .mapInArrow(explode_golay_keys, "key long, bits long")
        .groupBy("key")
        .agg(F.floor(F.count("*") / samples_per_strip).alias("strips"))
        .filter(F.col("strips") > 2)
    )
    strip_id = F.pmod(F.xxhash64("bits"), F.col("strips"))
    tile_id = F.xxhash64(
        "key", F.least(strip_id, "other_strip"), F.greatest(strip_id, "other_strip")
    )
    # Repartition first: each fingerprint explodes into over 100 rows, so this narrow table has too few partitions.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        fingerprints.repartition(num_partitions, "bits")
        .mapInArrow(explode_golay_keys, "key long, bits long")
        .join(hot_keys, "key", "left")
        .withColumn(
            "other_strip", F.explode_outer(F.sequence(F.lit(0), F.col("strips") - 1))
        )
        .select(tile_id.alias("tile"), "bits")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_candidates, "src long, dst long")
        .distinct()
    )


def golay_syndromes(words: np.ndarray) -> np.ndarray:
    """Compute the syndrome of each 23-bit word: its remainder modulo the generator polynomial, 0 for a codeword."""
    for shift in range(11, -1, -1):
        words = words ^ (words >> (shift + 11) & 1) * (GOLAY_POLYNOMIAL << shift)
    return words


def build_golay_correction_table() -> np.ndarray:
    """Build a lookup table from syndrome to the error patterns that map a word to its nearby codewords.

    Each row covers the codewords that the word or any of its 23 one-bit neighbours decodes to. The code is perfect,
    so every word is within distance 3 of exactly one codeword, which is listed first. A word at distance 3 has five
    more codewords at distance 4; for closer words, the row repeats the single error pattern.
    """
    bit_masks = [1 << bit for bit in range(23)]
    errors = np.array(
        [sum(masks) for weight in range(4) for masks in combinations(bit_masks, weight)]
    )
    corrections = np.repeat(
        errors[np.argsort(golay_syndromes(errors))][:, None], 6, axis=1
    )
    four_bit_errors = np.array([sum(masks) for masks in combinations(bit_masks, 4)])
    four_bit_errors = four_bit_errors[
        np.argsort(golay_syndromes(four_bit_errors), kind="stable")
    ].reshape(-1, 5)
    corrections[golay_syndromes(four_bit_errors[:, 0]), 1:] = four_bit_errors
    return corrections


def golay_keys(
    bits: np.ndarray, corrections: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Generate blocking keys such that any two fingerprints within Hamming distance 4 share at least one.

    Returns ``(row_indices, keys)``, where ``row_indices`` holds the position in ``bits`` of each key's fingerprint.

    Each segment decodes to the indices of up to six nearby codewords, the nearest of which is its primary index.
    Segments within two bits share an index, that of the word between them; segments within one bit share the smaller
    of their two primary indices. Four bit errors either leave one segment intact and at most two errors in another,
    or leave two segments with one error each and the third with at most two. A key is therefore either one exact
    segment plus an index of another (33 bits), or one index per segment (36 bits), at least two of which do not
    exceed their segment's primary index.
    """
    segments = [
        bits >> offset & (1 << width) - 1 for offset, width in FINGERPRINT_SEGMENTS
    ]
    indices = [
        (segment[:, None] ^ corrections[golay_syndromes(segment)]) >> 11
        for segment in segments
    ]
    is_distinct = [(index != index[:, :1]) | (np.arange(6) == 0) for index in indices]
    is_at_most_primary = [(index <= index[:, :1]).astype(np.int8) for index in indices]

    keys, key_masks = [], []
    for family, (exact, fuzzy) in enumerate(permutations(range(3), 2), 1):
        keys.append(family << 36 | segments[exact][:, None] << 12 | indices[fuzzy])
        key_masks.append(is_distinct[fuzzy])
    a, b, c = np.indices((6, 6, 6)).reshape(3, -1)
    has_two_low_indices = (
        is_at_most_primary[0][:, a]
        + is_at_most_primary[1][:, b]
        + is_at_most_primary[2][:, c]
        >= 2
    )
    keys.append(indices[0][:, a] << 24 | indices[1][:, b] << 12 | indices[2][:, c])
    key_masks.append(
        is_distinct[0][:, a]
        & is_distinct[1][:, b]
        & is_distinct[2][:, c]
        & has_two_low_indices
    )

    row_indices, col_indices = np.nonzero(np.hstack(key_masks))
    return row_indices, np.hstack(keys)[row_indices, col_indices]


def _build_spanning_edges(
    tiles: np.ndarray, bits: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare fingerprints within each run of equal ``tiles`` and link each to the smallest in its component."""
    values, nodes = np.unique(bits, return_inverse=True)
    root = np.arange(len(values))
    rows, offset = np.arange(len(tiles)), 0
    while len(rows):
        offset += 1
        rows = rows[rows + offset < len(tiles)]
        rows = rows[tiles[rows] == tiles[rows + offset]]
        matched_rows = rows[
            np.bitwise_count((bits[rows] ^ bits[rows + offset]).view(np.uint64))
            <= max_distance
        ]
        left = nodes[matched_rows]
        right = nodes[matched_rows + offset]
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root[root] != root).any():
                root = root[root]
    non_root_nodes = np.flatnonzero(root != np.arange(len(values)))
    return pa.record_batch(
        {"src": values[non_root_nodes], "dst": values[root[non_root_nodes]]}
    )

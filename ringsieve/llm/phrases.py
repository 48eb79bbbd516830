"""Extract collocations: phrases whose words co-occur far more often than they occur separately.

Nearly all phrases in a corpus are rare, so the frequent ones are mined with the partition algorithm (Savasere,
Omiecinski and Navathe, 1995):

1. Each input partition is split into single-language *shards*, and their words are dictionary-encoded.
2. Each shard is mined exhaustively, with the minimum support scaled to its fraction of the language's words.
   A globally frequent phrase must be locally frequent in at least one shard.
3. The locally frequent phrases are merged. Each is shuffled as a fingerprint and a count, compressed to about two
   bytes. The counts give an upper bound on each global count, which keeps the candidate set small even when many
   shards have a minimum support of 1.
4. Each shard recounts the candidates by their actual words, and the counts are summed to exact totals.

Fingerprint collisions can only add candidates. Candidates are shuffled to their shards, never broadcast.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from ringsieve.operators.joins import lookup
from ringsieve.operators.ordering import rank_within_groups
from ringsieve.session import StepTables, spool

MIN_COUNT = 10
MAX_WORDS = 3
NESTED_PHRASE_RATIO = Fraction(1, 2)
MAX_PHRASES_PER_LANGUAGE = 2000
SCORE_SCALE = 1_000_000
UNKNOWN_LANGUAGE = "und"

# Phrases never span any of these characters.
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"

SHARD_BYTES = 16 << 20
PHRASES_PER_BUCKET = 1 << 20

# All phrase delimiters are normalized to this token, which has word id 0 in every shard.
_DELIMITER = b"\n"
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{ascii_uppercase}\t{PHRASE_DELIMITERS}".encode(),
    f"{ascii_lowercase} ".encode() + _DELIMITER * len(PHRASE_DELIMITERS),
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Use twice as many fingerprints as phrases per bucket to limit collisions.
_FINGERPRINTS_PER_BUCKET = 2 * PHRASES_PER_BUCKET
_RECOUNT_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "bucket": pa.int64(),
        "phrases": pa.binary(),
        "counts": pa.binary(),
    }
)

TOP_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_extract_all(lowered, '[^.,;:!?\x0A-\x0D]+')), '[^ \t]+') AS words
    FROM (SELECT lang, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS lowered FROM documents)
), windows AS (
    SELECT lang, unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three FROM pieces
), counts AS (
    SELECT lang, words, count(*)::HUGEINT AS f
    FROM (SELECT lang, unnest([[one], [one, two], [one, two, three]]) AS words FROM windows)
    WHERE words[-1] IS NOT NULL
    GROUP BY lang, words
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), candidates AS (
    SELECT * FROM counts WHERE len(words) > 1 AND f >= 10
), nested AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, f FROM candidates WHERE len(words) = 3
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM candidates c ANTI JOIN nested o ON o.lang = c.lang AND o.words = c.words AND 100 * o.f >= 50 * c.f
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f::BIGINT AS a, head.f::BIGINT AS l, rest.f::BIGINT AS r,
           (1000000 * c.f * c.f // (head.f * rest.f))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
"""


def top_collocations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each language's 2,000 highest-scoring two- or three-word phrases that occur at least ten times."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    collocations = rank_collocations(
        score_collocations(count_frequent_phrases(documents))
    )
    if output_dir is None:
        return collocations
    collocations.write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def count_frequent_phrases(
    documents: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    *,
    shard_bytes: int = SHARD_BYTES,
    bucket_phrases: int = PHRASES_PER_BUCKET,
) -> DataFrame:
    """Count all phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    Returns ``lang``, ``phrase``, ``count`` and ``lang_words``, the language's total word count. Only A-Z are
    lowercased, words are separated by spaces and tabs, and overlapping occurrences are all counted. A null language
    becomes ``und``. Null and empty texts contribute no words, long texts are not truncated, and rows are not
    deduplicated. Only ``lang`` and ``text`` are read. Empty input yields no rows.
    The keyword-only arguments affect the execution plan, never the result.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("min_count and max_words must be at least 1")
    texts = documents.where(F.col("text").isNotNull()).select(
        F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        F.col("text").cast("binary"),
    )
    with StepTables(documents.sparkSession) as steps:
        split_batches = partial(_split_into_shards, shard_bytes=shard_bytes)
        shards = texts.mapInArrow(
            split_batches, "lang string, n_words long, vocabulary binary, words binary"
        )
        shards = steps.write(
            shards.withColumn("shard", F.monotonically_increasing_id())
        )
        lang_stats = steps.write(
            shards.groupBy("lang")
            .agg(F.sum("n_words").alias("lang_words"))
            .withColumn(
                "buckets", F.ceil(F.col("lang_words") * max_words / bucket_phrases)
            )
        )
        shards = lookup(shards, lang_stats, "lang", "inner")

        local_candidates = shards.mapInArrow(
            partial(_mine_shards, min_count=min_count, max_words=max_words),
            "language string, bucket long, sender long, support long, fingerprints binary, counts binary",
        )
        candidates = local_candidates.groupBy("language", "bucket").applyInArrow(
            lambda bucket: _merge_local_candidates(bucket, min_count),
            "receiver long, bucket long, fingerprints binary",
        )
        partial_counts = (
            shards.groupBy("shard")
            .cogroup(candidates.groupBy("receiver"))
            .applyInArrow(
                lambda shard, shard_candidates: _count_candidates(
                    shard, shard_candidates, max_words
                ),
                from_arrow_schema(_RECOUNT_SCHEMA),
            )
        )
        counts = partial_counts.groupBy("lang", "bucket").applyInArrow(
            lambda bucket: _sum_candidate_counts(bucket, min_count),
            "lang string, phrase binary, count long",
        )
        counts = counts.withColumn("phrase", F.col("phrase").cast("string"))
        return spool(
            lookup(counts, lang_stats, "lang", "inner").select(
                "lang", "phrase", "count", "lang_words"
            )
        )


def score_collocations(
    counts: DataFrame, nested_ratio: Fraction = NESTED_PHRASE_RATIO
) -> DataFrame:
    """Score the multi-word phrases returned by :func:`count_frequent_phrases`.

    Each split of a phrase with count ``a`` into parts with counts ``l`` and ``r`` scores
    ``floor(1000000 * a * a / (l * r))`` in exact arithmetic. The lowest-scoring split is used, with ties going to the
    first. A phrase is excluded if at least ``nested_ratio`` of its occurrences are inside one longer frequent phrase.
    """
    phrase = F.col("phrase")
    words = F.split("phrase", " ")
    split_pos = F.col("cut")
    num_words = F.size(words)
    candidates = counts.where(phrase.contains(" ")).toDF("lang", "phrase", "a", "n")

    # A phrase is never more frequent than its subphrases, so only one-word extensions need to be checked.
    subphrases = F.array(
        *(F.array_join(F.slice(words, start, num_words - 1), " ") for start in (1, 2))
    )
    nested = (
        candidates.where(num_words > 2)
        .select("lang", F.explode(subphrases).alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("inside_longer"))
    )
    splits = (
        candidates.join(nested, ["lang", "phrase"], "left")
        .where(
            F.coalesce("inside_longer", F.lit(0)) * nested_ratio.denominator
            < F.col("a") * nested_ratio.numerator
        )
        .withColumn("cut", F.explode(F.sequence(F.lit(1), num_words - 1)))
    )
    for name, part in (
        ("l", F.slice(words, 1, split_pos)),
        ("r", F.slice(words, split_pos + 1, num_words)),
    ):
        part_counts = counts.select(
            phrase.alias("part"), "lang", F.col("count").alias(name)
        )
        splits = lookup(
            splits.withColumn("part", F.array_join(part, " ")),
            part_counts,
            ["part", "lang"],
            "inner",
        )

    phrase_count, left_count, right_count = (
        F.col(name).cast("decimal(19,0)") for name in "alr"
    )
    score = F.call_function(
        "div", phrase_count * phrase_count * SCORE_SCALE, left_count * right_count
    ).alias("score")
    return (
        splits.groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct(score, "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )


def rank_collocations(
    scored: DataFrame, limit: int = MAX_PHRASES_PER_LANGUAGE
) -> DataFrame:
    """Return the top ``limit`` phrases per language by score, count and UTF-8 byte order, using a distributed sort."""
    ranked = rank_within_groups(
        scored,
        ["lang"],
        [F.desc("score"), F.desc("a"), "phrase"],
        "rank",
        "scored_phrases",
    )
    return ranked.where(F.col("rank") <= limit).select(
        "lang", "rank", *scored.drop("lang").columns
    )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Buffer text by language, flushing the largest buffer as a shard whenever the total reaches ``shard_bytes``."""
    buffers = defaultdict(bytearray)
    buffered_bytes = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            delimited_text = _DELIMITER + text.as_py()
            buffers[lang] += delimited_text
            buffered_bytes += len(delimited_text)
            if buffered_bytes >= shard_bytes:
                largest_lang = max(buffers, key=lambda name: len(buffers[name]))
                buffered_bytes -= len(buffers[largest_lang])
                yield from _encode_shard(largest_lang, buffers.pop(largest_lang))
    for lang, text in buffers.items():
        yield from _encode_shard(lang, text)


def _encode_shard(lang: str, text: bytearray) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode ``text`` into one row of vocabulary and word ids. Yield nothing if it has no words."""
    normalized = (
        bytes(text)
        .translate(_NORMALIZATION_TABLE)
        .replace(_DELIMITER, b" " + _DELIMITER + b" ")
    )
    words = pc.split_pattern(pa.array([normalized], pa.large_binary()), " ").flatten()
    encoded = words.filter(pc.not_equal(pc.binary_length(words), 0)).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    if n_words := np.count_nonzero(word_ids):
        vocabulary = zstandard.compress(
            b" ".join(encoded.dictionary.to_numpy(False)), 1
        )
        shard = {
            "lang": lang,
            "n_words": n_words,
            "vocabulary": vocabulary,
            "words": _compress_ints(word_ids),
        }
        yield pa.RecordBatch.from_pylist([shard])


class _Shard:
    """A decompressed shard. Its phrase keys hold the bucket in the high 32 bits and a fingerprint in the low 32."""

    def __init__(self, row: dict) -> None:
        self.vocabulary = zstandard.decompress(row["vocabulary"]).split(b" ")
        self.words = _decompress_ints(row["words"])
        self.buckets = np.uint64(row["buckets"])

    def phrases(self, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and keys of all phrases, for each length from 1 to ``max_words``."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, self.vocabulary), np.uint64, len(self.vocabulary)
        )
        word_ids = np.append(self.words, np.uint32(0))
        starts = np.arange(len(self.words), dtype=np.uint32)
        hashes = np.zeros(len(self.words), np.uint64)
        for offset in range(max_words):
            next_ids = word_ids[starts + np.uint32(offset)]
            is_word = next_ids != 0
            starts = starts[is_word]
            hashes = hashes[is_word] * _GOLDEN_RATIO + word_hashes[next_ids[is_word]]
            yield starts, (
                hashes >> 32
            ) * self.buckets >> 32 << 32 | hashes & _FINGERPRINTS_PER_BUCKET - 1


def _mine_shards(
    batches: Iterator[pa.RecordBatch], min_count: int, max_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the fingerprints of locally frequent phrases per shard and bucket, with counts capped at ``min_count``."""
    for row in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        min_support = -(-min_count * row["n_words"] // row["lang_words"])
        keys = np.concatenate([keys for _, keys in _Shard(row).phrases(max_words)])
        keys, counts = np.unique(keys, return_counts=True)
        keys, counts = keys[counts >= min_support], np.minimum(
            counts[counts >= min_support], min_count
        )
        # A shard that prunes infrequent phrases must emit a row for every bucket, even those with no candidates.
        buckets = (
            np.arange(row["buckets"], dtype=np.uint64)
            if min_support > 1
            else pc.unique(keys >> 32).to_numpy()
        )
        bounds = list(pairwise([*np.searchsorted(keys, buckets << 32), len(keys)]))
        yield pa.record_batch(
            {
                "language": pa.repeat(row["lang"], len(buckets)),
                "bucket": buckets.view(np.int64),
                "sender": pa.repeat(row["shard"], len(buckets)),
                "support": pa.repeat(min_support, len(buckets)),
                "fingerprints": [
                    _compress_sorted_ints(keys[start:end].astype(np.uint32))
                    for start, end in bounds
                ],
                "counts": [_compress_ints(counts[start:end]) for start, end in bounds],
            }
        )


def _merge_local_candidates(local_candidates: pa.Table, min_count: int) -> pa.Table:
    """Return a bucket's fingerprints that can still reach ``min_count``, for each shard that may contain them."""
    shard_fingerprints = [
        _decompress_ints(packed).cumsum(dtype=np.int64)
        for packed in local_candidates["fingerprints"].to_pylist()
    ]
    max_pruned_counts = local_candidates["support"].to_numpy() - 1
    upper_bounds = np.full(_FINGERPRINTS_PER_BUCKET, max_pruned_counts.sum())
    for fingerprints, counts, max_pruned in zip(
        shard_fingerprints, local_candidates["counts"].to_pylist(), max_pruned_counts
    ):
        upper_bounds[fingerprints] += _decompress_ints(counts) - max_pruned

    is_candidate = upper_bounds >= min_count
    shard_candidates = [
        _compress_sorted_ints(
            np.flatnonzero(is_candidate)
            if max_pruned
            else fingerprints[is_candidate[fingerprints]]
        )
        for fingerprints, max_pruned in zip(shard_fingerprints, max_pruned_counts)
    ]
    return pa.table(
        {
            "receiver": local_candidates["sender"],
            "bucket": local_candidates["bucket"],
            "fingerprints": shard_candidates,
        }
    )


def _count_candidates(
    shards: pa.Table, candidates: pa.Table, max_words: int
) -> pa.Table:
    """Return one row per bucket with the shard's candidate phrases, as delimited text, and their exact counts."""
    (row,) = shards.to_pylist()
    shard = _Shard(row)
    vocabulary = pa.array(shard.vocabulary, pa.binary())
    candidate_rows = candidates.to_pylist()
    candidate_keys = pa.chunked_array(
        [
            entry["bucket"] << 32 | _decompress_ints(entry["fingerprints"]).cumsum()
            for entry in candidate_rows
        ]
    )

    counts_by_length = []
    for length, (starts, keys) in enumerate(shard.phrases(max_words), 1):
        is_candidate = pc.is_in(keys, candidate_keys).to_numpy(False)
        words = {
            f"word_{offset}": shard.words[starts[is_candidate] + np.uint32(offset)]
            for offset in range(length)
        }
        occurrences = pa.table(
            {"bucket": (keys[is_candidate] >> 32).view(np.int64), **words}
        )
        counted = occurrences.group_by(
            occurrences.column_names, use_threads=False
        ).aggregate([([], "count_all")])
        phrases = pc.binary_join_element_wise(
            *(vocabulary.take(counted[name]) for name in words), b" "
        )
        counts_by_length.append(
            pa.table(
                {
                    "bucket": counted["bucket"],
                    "phrase": phrases,
                    "count": counted["count_all"],
                }
            )
        )

    sorted_counts = pa.concat_tables(counts_by_length).sort_by(
        [("bucket", "ascending"), ("phrase", "ascending")]
    )
    buckets, bucket_starts = np.unique(sorted_counts["bucket"], return_index=True)
    phrases = pa.ListArray.from_arrays(
        np.append(bucket_starts, len(sorted_counts)),
        sorted_counts["phrase"].combine_chunks(),
    )
    counts = sorted_counts["count"].to_numpy()
    partial_counts = {
        "lang": pa.repeat(row["lang"], len(buckets)),
        "bucket": buckets,
        "phrases": [
            zstandard.compress(joined)
            for joined in pc.binary_join(phrases, _DELIMITER).to_pylist()
        ],
        "counts": [
            _compress_ints(counts[start:end])
            for start, end in pairwise([*bucket_starts, len(counts)])
        ],
    }
    return pa.table(partial_counts, _RECOUNT_SCHEMA)


def _sum_candidate_counts(partial_counts: pa.Table, min_count: int) -> pa.Table:
    """Sum a bucket's per-shard counts and return the phrases that occur at least ``min_count`` times."""
    joined = pa.array(
        map(zstandard.decompress, partial_counts["phrases"].to_pylist()), pa.binary()
    )
    counts = np.concatenate(
        [_decompress_ints(packed) for packed in partial_counts["counts"].to_pylist()],
        dtype=np.int64,
    )
    phrase_counts = pa.table(
        {"phrase": pc.split_pattern(joined, _DELIMITER).flatten(), "count": counts}
    )
    totals = phrase_counts.group_by("phrase", use_threads=False).aggregate(
        [("count", "sum")]
    )
    frequent = totals.filter(pc.greater_equal(totals["count_sum"], min_count))
    lang = pa.repeat(partial_counts["lang"][0], len(frequent))
    return pa.table(
        {"lang": lang, "phrase": frequent["phrase"], "count": frequent["count_sum"]}
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress 32-bit integers, byte-shuffling them first because their high bytes are mostly zero."""
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _compress_sorted_ints(values: np.ndarray) -> bytes:
    """Delta-encode and compress ascending integers. To restore them, decompress and take the cumulative sum."""
    return _compress_ints(np.diff(values, prepend=0))


def _decompress_ints(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(4, -1)
        .T.ravel()
        .view("<u4")
    )

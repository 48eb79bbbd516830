"""Remove lines that are exact or near duplicates of an earlier line in the corpus, using only DataFrame functions.

Lines are compared as sets of words, with an exact similarity join based on PPJoin (Xiao et al., 2008):

1. Exact duplicates are found by aggregation, so that boilerplate enters the join only once.
2. Each line's words are sorted rarest first. Similar lines must share a word in their short prefixes. Where even that
   word is common, as in logs and tables, short lines are joined on pairs of prefix words (Wang et al., 2012).
3. Candidate pairs are pruned by a length filter, a positional filter and a bit sketch (Sandes et al., 2020).
4. The Jaccard similarity of the remaining pairs is verified on the full word sets.

One earlier match is enough to remove a line, so the pairs in a large group of similar lines are never materialized.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringsieve.operators.joins import lookup
from ringsieve.session import StepTables, spool

MIN_SIMILARITY = 0.8
RARITY_BITS = 20
# Sketches cannot distinguish long lines, so require one extra shared prefix word per this many words in the line.
WORDS_PER_EXTRA_MATCH = 100
HOT_KEY_LINE_THRESHOLD = 16
# A word is common if its bucket count exceeds both this multiple of the mean count and the hot key threshold.
COMMON_WORD_FACTOR = 64
# Maximum unmatched words for a line to be indexed by word pairs; any more would generate too many pairs.
PAIRED_SLACK = 8
MAX_BROADCAST_LINES = 2_000_000

# Identifies and orders lines in the corpus. ``version`` is a hash of the text and distinguishes rows that share an id.
LINE_KEY_COLUMNS = ["doc_id", "version", "line_no"]


def deduplicated_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove from every document the lines with a word Jaccard similarity of at least 80% to an earlier line.

    Returns ``doc_id``, the remaining ``text``, the original ``n_lines`` and ``n_removed``.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    cleaned = remove_repeated_lines(documents.select("doc_id", "text"))
    if output_dir is None:
        return cleaned
    cleaned.write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def remove_repeated_lines(
    documents: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    *,
    crowd_lines: int = HOT_KEY_LINE_THRESHOLD,
    rarity_bits: int = RARITY_BITS,
    broadcast_lines: int = MAX_BROADCAST_LINES,
) -> DataFrame:
    """Remove from ``text`` each line that has a Jaccard similarity of ``min_similarity`` or more to an earlier one.

    Lines are split on line feeds and ordered by ``doc_id``, then by position; the earlier line may itself be removed.
    Words are split on ASCII whitespace and compared verbatim, using 64-bit hashes. Every row is returned with its
    original columns plus ``n_lines`` and ``n_removed``, which overwrite existing columns of those names.

    Blank lines are kept, and a null text stays null with zero lines. Rows with a null id cannot be ordered and pass
    through unchanged. Rows with the same id and text count as one document and get the same result; different texts
    with the same id are ordered by hash. Texts and lines are never truncated, and empty input returns no rows.
    The keyword-only arguments tune the query plan and never affect the result.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    threshold = Fraction(str(min_similarity)).limit_denominator(10_000)
    texts = documents.select("doc_id", "text").dropna()
    numbered_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    is_marked = F.coalesce(F.array_contains("marked", F.col("line_no")), F.lit(False))

    with StepTables(documents.sparkSession) as steps:
        lines = texts.withColumn("version", F.xxhash64("text")).select(
            "doc_id", "version", numbered_lines
        )
        exact_duplicates = _find_exact_duplicate_lines(steps, lines)
        distinct_lines = (
            _with_marked_lines(texts, exact_duplicates, broadcast_lines)
            .select("doc_id", "version", "marked", numbered_lines)
            .filter(~is_marked)
            .select(*LINE_KEY_COLUMNS, "line")
        )

        masks = steps.write(
            _build_rarity_masks(distinct_lines, rarity_bits, crowd_lines)
        )
        entries = _build_prefix_index(distinct_lines, masks, rarity_bits, threshold)
        is_candidate = _passes_candidate_filters(threshold) & (
            _precedes("a", "b") | _precedes("b", "a")
        )
        candidates = steps.write(
            entries.alias("a").join(
                entries.alias("b").hint("merge"), is_candidate, "left_semi"
            )
        )
        words = steps.write(
            _with_marked_lines(texts, candidates, broadcast_lines)
            .filter(F.col("marked").isNotNull())
            .select("doc_id", "version", "marked", numbered_lines)
            .filter(is_marked)
            .select(
                *LINE_KEY_COLUMNS, _distinct_word_hashes(F.col("line")).alias("words")
            )
        )
        duplicates = spool(
            _find_near_duplicate_lines(
                steps, candidates, words, threshold, crowd_lines
            ).unionByName(exact_duplicates)
        )

    rows = documents.drop("n_lines", "n_removed")
    n_lines = F.coalesce(F.array_size("lines"), F.lit(0))
    retained_line_numbers = F.array_except(F.sequence(F.lit(0), n_lines - 1), "marked")
    retained_lines = F.transform(
        retained_line_numbers, lambda line_no: F.col("lines")[line_no]
    )
    text = F.when(F.col("marked").isNull(), F.col("text")).otherwise(
        F.array_join(retained_lines, "\n")
    )
    return (
        _with_marked_lines(
            rows.select(
                "doc_id", "text", F.struct(rows.drop("text").columns).alias("row")
            ),
            duplicates,
            broadcast_lines,
        )
        .withColumn("lines", F.split("text", "\n"))
        .select(
            text.alias("text"),
            n_lines.alias("n_lines"),
            F.coalesce(F.array_size("marked"), F.lit(0)).alias("n_removed"),
            "row.*",
        )
        .select(*rows.columns, "n_lines", "n_removed")
    )


def _with_marked_lines(
    texts: DataFrame, line_keys: DataFrame, broadcast_lines: int
) -> DataFrame:
    """Add ``version`` and ``marked``, each text's line numbers found in ``line_keys``, or null if there are none.

    Uses a broadcast join for up to ``broadcast_lines`` keys and a shuffle join beyond that.
    """
    marked_lines = line_keys.groupBy("doc_id", "version").agg(
        F.collect_set("line_no").alias("marked")
    )
    if line_keys.count() <= broadcast_lines:
        marked_lines = F.broadcast(marked_lines)
    return texts.withColumn("version", F.xxhash64("text")).join(
        marked_lines, ["doc_id", "version"], "left"
    )


def _find_exact_duplicate_lines(steps: StepTables, lines: DataFrame) -> DataFrame:
    """Return the keys of non-blank lines that are identical to an earlier line."""
    # Checking the first character short-circuits the regular expression for most lines.
    has_words = (F.ascii("line") > ord(" ")) | F.col("line").rlike(r"\S")
    digest_columns = {"digest": F.xxhash64("line"), "check": F.hash("line")}
    digests = steps.write(
        lines.filter(has_words).withColumns(digest_columns).drop("line")
    )
    duplicate_groups = (
        digests.groupBy(*digest_columns)
        .agg(
            F.min(F.struct(*LINE_KEY_COLUMNS)).alias("first"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    duplicates = lookup(
        digests, duplicate_groups, list(digest_columns), "inner"
    ).filter(F.struct(*LINE_KEY_COLUMNS) != F.col("first"))
    return steps.write(duplicates.select(*LINE_KEY_COLUMNS), replacing=digests)


def _split_words(line: Column) -> Column:
    """Split a line into words, leaving empty strings between adjacent separators. Space-only lines skip the regex."""
    has_other_whitespace = reduce(or_, (line.contains(char) for char in "\t\v\f\r"))
    return F.when(has_other_whitespace, F.split(line, r"\s")).otherwise(
        F.split(line, " ")
    )


def _distinct_word_hashes(line: Column) -> Column:
    """Return the hashes of a line's distinct words."""
    hashes = F.transform(_split_words(line), lambda word: F.xxhash64(word))
    return F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))


def _build_rarity_masks(
    lines: DataFrame, bits: int, crowd_lines: int = HOT_KEY_LINE_THRESHOLD
) -> DataFrame:
    """Return one row with an array of ``2 ** bits`` ``masks`` that map word hashes to sort keys, rarest first.

    Words are counted in buckets, by the top ``bits`` of their hashes. XORing a hash with its bucket's mask replaces
    those bits with the bucket's rank, so distinct hashes keep distinct keys. Any fixed order keeps the join exact,
    and a fixed-size table can be sent to every task, which avoids a shuffle to join words with their counts.
    ``rare_buckets`` is the number of buckets ranked before those of the common words.
    """
    num_buckets = 1 << bits
    counts = (
        lines.select(F.explode(_split_words(F.col("line"))).alias("word"))
        .groupBy(F.shiftrightunsigned(F.xxhash64("word"), 64 - bits).alias("bucket"))
        .count()
    )
    # Pack two values into each long, because primitive arrays sort much faster than arrays of structs.
    count_and_bucket = F.least(
        "count", F.lit((1 << (63 - bits)) - 1)
    ) * num_buckets + F.col("bucket")
    # A literal range would be constant-folded into the plan and serialized with every task.
    all_buckets = F.sequence(F.count("*") * 0, F.lit(num_buckets - 1))
    empty_buckets = F.array_except(all_buckets, F.collect_list("bucket"))
    by_count = counts.agg(
        F.sort_array(F.concat(empty_buckets, F.collect_list(count_and_bucket))).alias(
            "pairs"
        ),
        F.greatest(
            F.sum("count") / num_buckets * COMMON_WORD_FACTOR, F.lit(crowd_lines)
        ).alias("rare_count"),
    )
    bucket_and_rank = F.sort_array(
        F.transform("pairs", lambda pair, rank: pair % num_buckets * num_buckets + rank)
    )
    rare_pairs = F.filter(
        "pairs", lambda pair: F.shiftright(pair, bits) <= F.col("rare_count")
    )

    def build_mask(pair: Column, bucket: Column) -> Column:
        signed_rank = pair % num_buckets - num_buckets // 2
        return F.shiftleft(signed_rank.bitwiseXOR(bucket), 64 - bits)

    return by_count.select(
        F.transform(bucket_and_rank, build_mask).alias("masks"),
        F.size(rare_pairs).alias("rare_buckets"),
    )


def _build_prefix_index(
    lines: DataFrame, masks: DataFrame, rarity_bits: int, threshold: Fraction
) -> DataFrame:
    """Return one row per prefix ``word`` or word pair of a line, with the line's key, ``size`` and sketch.

    ``longest_partner`` encodes the length and positional filters: it is the size of the longest line that can still
    be similar if this is the first word the two share. Every word flips one of the sketch's 128 bits, with common
    words using the upper half. ``sketch`` is the XOR of both halves, which is enough for short lines; longer ones
    also store ``upper_half``.
    """
    rare_buckets = masks.select("rare_buckets").first()[0]
    max_rare_key = F.lit((rare_buckets << (64 - rarity_bits)) - (1 << 63) - 1).cast(
        "long"
    )

    # Reference the masks column only once, so the optimizer inlines it instead of copying it into every row.
    def to_rarity_key(word: Column) -> Column:
        return F.coalesce(
            word.bitwiseXOR(
                F.col("masks")[F.shiftrightunsigned(word, 64 - rarity_bits)]
            ),
            F.lit(0),
        )

    def flip_bit(bits: Column, word: Column) -> Column:
        return bits.bitwiseXOR(
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), word.bitwiseAND(63).cast("int")
            )
        )

    # Nullable columns would make the planner push null checks below the join, recomputing the words.
    def build_sketch(words: Column) -> Column:
        return F.coalesce(F.aggregate(words, F.lit(0).cast("long"), flip_bit), F.lit(0))

    size, (numerator, denominator) = (
        F.col("size").cast("long"),
        threshold.as_integer_ratio(),
    )
    prefix_size = (
        F.floor(size * (denominator - numerator) / denominator)
        + _min_prefix_overlap(size, threshold)
    ).cast("int")
    max_overlap = F.least(
        size, _min_prefix_overlap(size, threshold) + size - F.col("position") - 1
    )
    # A sentinel sorts between the rare and common words, which splits them without evaluating a lambda per word.
    sorted_keys = F.sort_array(
        F.concat(F.transform("hashes", to_rarity_key), F.array(max_rare_key))
    )
    sentinel_position = F.array_position("ordered", max_rare_key).cast("int")
    single_word_entries = (
        lines.select(
            *LINE_KEY_COLUMNS, _distinct_word_hashes(F.col("line")).alias("hashes")
        )
        .withColumn("size", F.coalesce(F.size("hashes"), F.lit(0)))
        .withColumn("masks", masks.select("masks").scalar())
        .select(*LINE_KEY_COLUMNS, "size", sorted_keys.alias("ordered"))
        .select(
            *LINE_KEY_COLUMNS,
            "size",
            F.slice("ordered", 1, sentinel_position - 1).alias("rare"),
            F.slice("ordered", sentinel_position + 1, F.col("size")).alias("common"),
        )
        .select(
            *LINE_KEY_COLUMNS,
            "size",
            build_sketch(F.col("rare")).alias("lower_half"),
            build_sketch(F.col("common")).alias("upper_half"),
            F.slice(F.concat("rare", "common"), 1, prefix_size + 1).alias("prefix"),
        )
        .select(
            *LINE_KEY_COLUMNS,
            "size",
            F.col("lower_half").bitwiseXOR(F.col("upper_half")).alias("sketch"),
            F.when(size > 64, F.col("upper_half")).alias("upper_half"),
            "prefix",
            F.posexplode_outer(F.slice("prefix", 1, prefix_size)).alias(
                "position", "word"
            ),
        )
    )
    return (
        _pair_common_words(single_word_entries, F.col("word") > max_rare_key, threshold)
        .withColumn(
            "longest_partner",
            (F.floor(max_overlap * (numerator + denominator) / numerator) - size).cast(
                "int"
            ),
        )
        .drop("position")
    )


def _pair_common_words(
    entries: DataFrame, is_common: Column, threshold: Fraction
) -> DataFrame:
    """Replace each common ``word`` of a short line with its pairs with every later word in the ``prefix``.

    The prefix is extended by one word, so it contains the second word that two similar lines share. The single-word
    entry is also kept if a matching line could be too long to be paired, or if one shared word is enough.
    """
    size, (numerator, denominator), step = (
        F.col("size").cast("long"),
        threshold.as_integer_ratio(),
        F.col("step"),
    )
    max_paired_size = min(
        PAIRED_SLACK * denominator // max(denominator - numerator, 1),
        WORDS_PER_EXTRA_MATCH - 1,
    )
    remaining_prefix = F.when(
        is_common & (size <= max_paired_size),
        F.slice("prefix", F.col("position") + 1, F.col("size")),
    )
    needs_single_word = (size > max_paired_size * numerator // denominator) | (
        size * numerator <= denominator
    )
    return (
        entries.select(
            "*", F.posexplode_outer(remaining_prefix).alias("step", "second")
        )
        .filter(~step.eqNullSafe(0) | needs_single_word)
        .withColumns(
            {
                "word": F.when(step > 0, F.xxhash64("word", "second")).otherwise(
                    F.col("word")
                ),
                "position": F.col("position") + F.greatest(step - 1, F.lit(0)),
            }
        )
        .drop("prefix", "step", "second")
    )


def _min_prefix_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum number of prefix words that two similar lines share if the shorter has ``size`` words."""
    return 1 + (size / max(WORDS_PER_EXTRA_MATCH, 2 / float(threshold))).cast("long")


def _precedes(left_alias: str, right_alias: str) -> Column:
    """Return whether the line from ``left_alias`` comes before the line from ``right_alias`` in the corpus."""
    is_earlier = F.lit(False)
    for name in reversed(LINE_KEY_COLUMNS):
        left = F.col(f"{left_alias}.{name}")
        right = F.col(f"{right_alias}.{name}")
        is_earlier = (left < right) | ((left == right) & is_earlier)
    return is_earlier


def _meets_jaccard_threshold(overlap: Column, threshold: Fraction) -> Column:
    """Return whether lines ``a`` and ``b`` with ``overlap`` shared words meet the threshold, in exact arithmetic."""
    total_size = F.col("a.size") + F.col("b.size")
    return (
        overlap.cast("long") * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


def _passes_candidate_filters(threshold: Fraction) -> Column:
    """Return whether the index entries ``a`` and ``b`` pass the prefix, length, positional and sketch filters."""
    a_size, b_size = F.col("a.size"), F.col("b.size")
    upper_diff = F.coalesce(
        F.col("a.upper_half").bitwiseXOR(F.col("b.upper_half")), F.lit(0)
    )
    lower_diff = F.col("a.sketch").bitwiseXOR(F.col("b.sketch")).bitwiseXOR(upper_diff)
    return (
        (F.col("a.word") == F.col("b.word"))
        & (a_size <= F.col("b.longest_partner"))
        & (b_size <= F.col("a.longest_partner"))
        & _meets_jaccard_threshold(
            F.shiftright(
                a_size + b_size - F.bit_count(upper_diff) - F.bit_count(lower_diff), 1
            ),
            threshold,
        )
    )


def _find_near_duplicate_lines(
    steps: StepTables,
    candidates: DataFrame,
    words: DataFrame,
    threshold: Fraction,
    crowd_lines: int,
) -> DataFrame:
    """Return the keys of the lines that are verified to be similar to an earlier line.

    For join keys with at most ``crowd_lines`` candidates, pairs are enumerated and each is verified once. For hot
    keys, the word sets are attached first and compared in a semi-join, which stops at a line's first match.
    """
    hot_keys = candidates.groupBy("word").count().filter(F.col("count") > crowd_lines)
    with_counts = steps.write(
        lookup(candidates, hot_keys, "word"), replacing=candidates
    )
    is_candidate = _passes_candidate_filters(threshold) & _precedes("b", "a")
    is_similar = _meets_jaccard_threshold(
        F.size(F.array_intersect("a.words", "b.words")), threshold
    )

    cold_entries = with_counts.filter(F.col("count").isNull()).withColumn(
        "place", F.struct(*LINE_KEY_COLUMNS)
    )
    pairs = (
        cold_entries.alias("a")
        .join(cold_entries.alias("b"), is_candidate)
        .groupBy(F.col("a.place").alias("later"), F.col("b.place").alias("earlier"))
        .agg(
            F.count("*").alias("matches"),
            F.min(F.least("a.size", "b.size")).alias("shorter"),
        )
        .filter(F.col("matches") >= _min_prefix_overlap(F.col("shorter"), threshold))
    )
    word_sets = words.select(
        F.struct(*LINE_KEY_COLUMNS).alias("place"),
        "words",
        F.size("words").cast("long").alias("size"),
    )
    cold_matches = (
        pairs.join(word_sets.alias("a"), F.col("later") == F.col("a.place"))
        .join(
            word_sets.alias("b"),
            (F.col("earlier") == F.col("b.place")) & is_similar,
            "left_semi",
        )
        .select("later.*")
    )

    hot_entries = with_counts.filter(F.col("count").isNotNull()).join(
        words, LINE_KEY_COLUMNS
    )
    hot_matches = hot_entries.alias("a").join(
        hot_entries.alias("b").hint("merge"), is_candidate & is_similar, "left_semi"
    )
    return cold_matches.unionByName(hot_matches.select(*LINE_KEY_COLUMNS)).distinct()

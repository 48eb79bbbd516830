"""Find and redact credentials in texts, with Column expressions only and without a shuffle.

Patterns catch the secrets that have a known shape. Keys of unknown shape give themselves away by randomness:
a window slides over every long run of a character class, and the run is reported when the Shannon entropy of
some window reaches the threshold of that class. Characters that an allow-list explains are blanked out first.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REDACTION_BLOCK_CHARS = 256
REDACTION_PLACEHOLDER = "[REDACTED]"

# An assignment to a telling name, a cloud access key id, and a long lower-case hexadecimal string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = r"[0-9a-f]{24,}"
PATTERN_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED_CHARS = 6


class CharacterClass(NamedTuple):
    """An alphabet in which keys are written, and the bits per character from which a window looks random."""

    kind: str
    alphabet: str
    min_entropy: float


# Each threshold is the first percentile, rounded down, of the entropy of WINDOW_CHARS characters drawn at random from
# 16, 36 or 62 symbols. So 99% of the shortest keys reach it, and longer keys have more windows in which to do so.
WINDOW_CHARS = 20
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 2.9),
    CharacterClass("entropy_base36", string.ascii_uppercase + string.digits, 3.4),
    CharacterClass("entropy_base36_lower", string.ascii_lowercase + string.digits, 3.4),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 3.6
    ),
)

# Harmless strings that look random. The rules apply in order, and each blanks out only the characters it matches.
ALLOW_LIST = (
    # A UUID, and an integrity hash.
    r"(?<!\p{Alnum})\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}(?!\p{Alnum})",
    r"^sha(1|256|384|512)-[\p{Alnum}+/]+",
    # A placeholder, up to the separators on either side of it.
    r"(?<!\p{Alnum})\p{Alnum}*?(?i:example|placeholder|changeme|abcdefgh|01234567|12345678)\p{Alnum}*",
    # A snake_case name from end to end, each part of it a word in one case or a short number, or both.
    r"^_*+(?:(?:[A-Z]{1,16}|[A-Z]?[a-z]{1,16}|[0-9])[0-9]{0,4}(?:_++|$)){2,}+$",
    # Three or more parts of a path, slug or name in a row, each of them a whole word, version or number.
    r"(?<![\p{Alnum}+])(?:(?:[A-Z]?[a-z]{2,16}[0-9]{0,2}|v?[0-9]{1,16})(?:[/_-]++|(?!\S))){3,}+",
    # What is left, if it is only words or only numbers.
    r"(?<!\S)(?:[^0-9\s]++|[^A-Za-z\s]++)(?!\S)",
)


def secret_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report where every document holds secrets, without repeating the secrets themselves.

    Returns, for each row: ``doc_id``; the pattern matches ``n_assign``, ``n_access`` and ``n_hex``; ``base_sha256``,
    a digest of those matches; and ``spans``, which lists them and the entropy findings as ``kind:start:end``.
    The span of a pattern is its whole match, so that of an assignment begins at the name.
    Repeated rows are each reported, other columns are ignored, and an empty table gives no rows.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")

    def of_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    findings = documents.select(
        "doc_id", find_secrets(F.col("text"), with_names=True).alias("secrets")
    ).select(
        "doc_id",
        *[
            F.size(of_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(listed(of_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )

    if output_dir is None:
        return findings
    findings.write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def find_secrets(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    window: int = WINDOW_CHARS,
    *,
    with_names: bool = False,
) -> Column:
    """The secrets of a whole text as an array of ``(kind, start, end)``, in code points with ``end`` exclusive.

    The span of an assignment is its value, which is all that needs redacting, or ``with_names`` its whole match.
    Spans are ordered by start, then by kind as listed above; those of different kinds may overlap.
    The ``allow_list`` holds regular expressions whose matches in a candidate string are hidden from the entropy
    window only; the rest of the candidate is still scanned.
    A null or empty text has no spans, and a long one is scanned to its end.
    """
    text = F.coalesce(text, F.lit(""))

    def assigned_chars(match: Column) -> Column:
        return F.length(F.regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))

    assignments = F.filter(
        _find_match_spans(text, ASSIGNMENT_PATTERN),
        lambda match: assigned_chars(match) >= MIN_ASSIGNED_CHARS,
    )
    if not with_names:
        assignments = F.transform(
            assignments,
            lambda own: own.withField("start", own["end"] - assigned_chars(own)),
        )
    any_class = "".join(
        sorted({character for each in classes for character in each.alphabet})
    )
    candidates = F.transform(
        _find_match_spans(text, f"[{re.escape(any_class)}]{{{window},}}"),
        lambda match: match.withField(
            "value", _mask_matches(match["value"], allow_list)
        ),
    )

    def spans(matches: Column, kind_number: int, offset: Column | int = 0) -> Column:
        return F.transform(
            matches,
            lambda match: F.struct(
                (match["start"] + offset).alias("start"),
                F.lit(kind_number).alias("kind_number"),
                (match["end"] + offset).alias("end"),
            ),
        )

    def random_runs(candidate: Column, character_class: CharacterClass) -> Column:
        return F.filter(
            _find_match_spans(
                candidate["value"],
                f"[{re.escape(character_class.alphabet)}]{{{window},}}",
            ),
            lambda run: max_window_entropy(
                run["value"], character_class.alphabet, window
            )
            >= character_class.min_entropy,
        )

    def entropy_spans(candidate: Column) -> Column:
        numbered = enumerate(classes, len(PATTERN_KINDS))
        return F.concat(
            *[
                spans(random_runs(candidate, each), number, candidate["start"])
                for number, each in numbered
            ]
        )

    found = F.concat(
        spans(assignments, 0),
        spans(_find_match_spans(text, ACCESS_KEY_PATTERN), 1),
        spans(_find_match_spans(text, HEX_STRING_PATTERN), 2),
        F.flatten(F.transform(candidates, entropy_spans)),
    )
    kinds = F.lit([*PATTERN_KINDS, *(each.kind for each in classes)])
    return F.transform(
        F.sort_array(found),
        lambda span: F.struct(
            F.get(kinds, span["kind_number"]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )


def max_window_entropy(
    run: Column, alphabet: str, window: int = WINDOW_CHARS
) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` consecutive characters of ``run``.

    With the counts ``c`` of a window's characters, its entropy is ``log2(window) - sum(c * log2(c)) / window``.
    A step of the window changes two counts, so the sum is updated by their two terms and never recomputed.
    ``run`` consists of characters of ``alphabet``; the result is null if it is shorter than the window.
    """

    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def slide(state: Column, move: Column) -> Column:
        entering = move["entering"]
        leaving = move["leaving"]
        counts = state["counts"]
        before_leaving = F.get(counts, leaving)
        before_entering = F.get(counts, entering) - (entering == leaving).cast("int")
        total = state["total"] + term(before_leaving - 1) - term(before_leaving)
        total = total + term(before_entering + 1) - term(before_entering)
        counts = F.transform(
            counts,
            lambda n, code: n
            + (code == entering).cast("int")
            - (code == leaving).cast("int"),
        )
        lowest = F.when(move["is_full"], F.least(state["lowest"], total))
        return F.struct(
            counts.alias("counts"), total.alias("total"), lowest.alias("lowest")
        )

    moves = _let(
        F.transform(
            F.split(run, ""),
            lambda character: F.position(character, F.lit(alphabet)) - 1,
        ),
        lambda codes: F.transform(
            codes,
            lambda code, at: F.struct(
                code.alias("entering"),
                F.coalesce(F.get(codes, at - window), F.lit(-1)).alias("leaving"),
                (at >= window - 1).alias("is_full"),
            ),
        ),
    )
    empty = F.struct(
        F.array_repeat(F.lit(0), len(alphabet)).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(None).cast("double").alias("lowest"),
    )
    return F.aggregate(
        moves,
        empty,
        slide,
        lambda state: F.round(math.log2(window) - state["lowest"] / window, 9),
    )


def merge_spans(spans: Column) -> Column:
    """The disjoint ``(start, end)`` regions covered by ``spans``, which are ordered by start."""

    def regions(ordered: Column, reach: Column) -> Column:
        starts = F.filter(
            ordered["start"],
            lambda start, at: (at == 0) | (start > F.get(reach, at - 1)),
        )
        ends = F.filter(
            reach,
            lambda end, at: F.coalesce(
                F.get(ordered, at + 1)["start"] > end, F.lit(True)
            ),
        )
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return _let(
        spans,
        lambda found: _let(
            _prefix_scan(found["end"], F.greatest), lambda reach: regions(found, reach)
        ),
    )


def redact(text: Column, spans: Column, mark: str = REDACTION_PLACEHOLDER) -> Column:
    """``text`` with every region that ``spans`` cover replaced by ``mark``. A null text stays null.

    A substring is found by walking from the start, so the kept parts are cut from blocks into which the text is
    split once. The cost is that of the length plus the spans, not of their product.
    """
    size = REDACTION_BLOCK_CHARS
    all_blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), 0)

    def cut(blocks: Column, start: Column, end: Column) -> Column:
        first = (start / size).cast("int")
        last = (end / size).cast("int")
        covering = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return F.substring(covering, start % size + 1, end - start)

    def kept_parts(regions: Column) -> Column:
        starts = F.array_prepend(regions["end"], 0)
        ends = F.array_append(regions["start"], F.length(text))
        parts = _let(
            all_blocks,
            lambda blocks: F.zip_with(
                starts, ends, lambda start, end: cut(blocks, start, end)
            ),
        )
        return F.when(F.size(regions) == 0, F.array(text)).otherwise(parts)

    return F.when(
        text.isNotNull(), F.array_join(_let(merge_spans(spans), kept_parts), mark)
    )


def _find_match_spans(text: Column, pattern: str) -> Column:
    """``(value, start, end)`` of the leftmost non-overlapping matches of ``pattern``.

    Spark returns matches without positions, so these are summed from the lengths of the matches and their gaps.
    """

    def located(values: Column) -> Column:
        gaps = F.when(
            F.size(values) > 0, F.slice(F.split(text, pattern), 1, F.size(values))
        ).otherwise(values)
        advances = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(
            values,
            _prefix_scan(advances, lambda left, right: left + right),
            lambda value, end: F.struct(
                value.alias("value"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
            ),
        )

    return _let(F.regexp_extract_all(text, F.lit(pattern), 0), located)


def _mask_matches(text: Column, patterns: Sequence[str]) -> Column:
    """``text`` with the matches of each pattern in turn overwritten by spaces, so that positions hold."""

    def then_spaces(gap: Column, match: Column) -> Column:
        return F.concat_ws("", gap, F.repeat(F.lit(" "), F.length(match)))

    def blanked(rest: Column, pattern: Column) -> Column:
        return F.array_join(
            F.zip_with(
                F.split(rest, pattern),
                F.regexp_extract_all(rest, pattern, 0),
                then_spaces,
            ),
            "",
        )

    # One fold, because Spark's planning time grows steeply with each level of nested array functions.
    return F.aggregate(F.lit(list(patterns)).cast("array<string>"), text, blanked)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """The running sum or maximum of an array of non-negative integers, in log2(n) passes of doubling stride."""

    def widen(partial: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            partial,
            lambda own, at: combine(
                own, F.coalesce(F.get(partial, at - stride), F.lit(0))
            ),
        )

    return _let(
        numbers,
        lambda row: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(row) + 1))), row, widen
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once; inside a lambda, Spark would compute it for every element."""
    return F.transform(F.array(value), body)[0]

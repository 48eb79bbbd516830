"""Test sequence packing against whole-text output of the tokenizers library and the lower bound on sequence count."""

import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from ringsieve.llm.packing import (
    TOKENIZER_FILE,
    assemble_sequences,
    best_fit_decreasing,
    tokenize_and_split,
    pack_pieces,
    packing_plan,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, load_sample_rows, tokenizer_path


def check_sequence_lengths(rows, capacity):
    """Assert that each sequence's pieces are contiguous from offset 0 and fit its capacity; return the token counts."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_packs_every_token_once_with_near_optimal_sequence_count(
    spark, sample_dir, corpus
):
    documents = [
        *enumerate(
            [row["text"] for row in load_sample_rows(sample_dir)] + EDGE_CASE_TEXTS
        ),
        (None, "a"),
        (None, "a"),
    ]
    tokenizer = Tokenizer.from_file(str(tokenizer_path(TOKENIZER_FILE)))
    expected = Counter()
    for doc_id, text in documents:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), 2048):
            piece = token_ids[start : start + 2048]
            expected[
                doc_id,
                start // 2048,
                start,
                len(piece),
                zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)),
            ] += 1
    plan_df = packing_plan(spark, corpus(documents=documents))
    assert plan_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert [dtype for _, dtype in plan_df.dtypes] == ["bigint", "int"] + ["bigint"] * 5
    rows = plan_df.collect()
    assert Counter(tuple(row)[:5] for row in rows) == expected
    sequence_lengths = check_sequence_lengths(rows, 2048)
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths) / 2048


def test_best_fit_selects_tightest_bin_instead_of_first():
    bins, offsets, loads = best_fit_decreasing([1, 7, 5, 4], 10)
    assert (bins.tolist(), offsets.tolist(), loads.tolist()) == (
        [1, 0, 1, 1],
        [9, 0, 0, 5],
        [7, 10],
    )
    with pytest.raises(ValueError, match="11 tokens"):
        best_fit_decreasing([11], 10)


def test_underfilled_bins_of_duplicate_rows_merge_across_levels(spark):
    pieces_df = spark.createDataFrame(
        [(1, "a", "b", "c", "d")] * 90,
        "length int, bin string, row string, offset string, fill string",
    )
    rows = pack_pieces(pieces_df, 100, partition_items=8, fan_in=2).collect()
    assert check_sequence_lengths(rows, 100) == [90]
    assert {(row.bin, row.row, row.fill) for row in rows} == {("a", "b", "d")}


def test_small_partitions_pack_within_one_percent_of_global_best_fit(spark):
    rng = random.Random(3)
    lengths = [min(int(rng.expovariate(1 / 40)) + 1, 200) for _ in range(4000)]
    pieces_df = spark.createDataFrame(
        list(enumerate(lengths)), "doc_id long, length long"
    )
    rows = pack_pieces(pieces_df, 200, partition_items=100, fan_in=4).collect()
    assert sorted((row.doc_id, row.length) for row in rows) == list(enumerate(lengths))
    assert len(check_sequence_lengths(rows, 200)) <= 1.01 * len(
        best_fit_decreasing(lengths, 200)[2]
    )


@pytest.mark.parametrize(
    "long_lengths", [range(51, 95), [60, 80]], ids=["many fills", "few fills"]
)
def test_tree_merge_matches_merging_all_underfilled_bins(spark, long_lengths):
    rng = random.Random(4)
    lengths = rng.choices(long_lengths, k=90) + rng.choices(range(20, 50), k=38)
    pieces_df = spark.createDataFrame(
        list(enumerate(lengths)), "doc_id long, length long"
    ).coalesce(1)

    # nearly_full=0 finalizes every bin in the first round. The high bits of sequence_id hold the partition ID.
    first_round_loads = Counter()
    loads_by_group = defaultdict(list)
    for row in pack_pieces(
        pieces_df, 100, partition_items=8, fan_in=16, nearly_full=0
    ).collect():
        first_round_loads[row.sequence_id] += row.length
    for sequence_id, load in first_round_loads.items():
        loads_by_group[(sequence_id >> 32) // 4].append(load)
    second_round_loads = [
        load
        for loads in loads_by_group.values()
        for load in best_fit_decreasing(loads, 100)[2]
    ]

    rows = pack_pieces(pieces_df, 100, partition_items=8, fan_in=4).collect()
    assert sorted((row.doc_id, row.length) for row in rows) == list(enumerate(lengths))
    assert sorted(check_sequence_lengths(rows, 100)) == sorted(
        best_fit_decreasing(second_round_loads, 100)[2].tolist()
    )


def test_high_fan_in_merge_is_not_limited_to_least_filled_bins(spark):
    lengths = random.Random(4).choices(range(15, 90), k=128)
    pieces_df = spark.createDataFrame(
        list(enumerate(lengths)), "doc_id long, length long"
    ).coalesce(1)
    unmerged = check_sequence_lengths(
        pack_pieces(
            pieces_df, 100, partition_items=4, fan_in=32, nearly_full=0
        ).collect(),
        100,
    )
    merged = check_sequence_lengths(
        pack_pieces(pieces_df, 100, partition_items=4, fan_in=32).collect(), 100
    )
    assert sorted(merged) == sorted(best_fit_decreasing(unmerged, 100)[2].tolist())


def test_sequences_contain_token_ids_and_only_oversized_documents_are_split(spark):
    documents_df = spark.createDataFrame(
        [(1, "a b c", 0), (2, "a b c d", 0), (3, "a b", 0)],
        "doc_id int, text string, piece int",
    )
    packed_df = pack_pieces(
        tokenize_and_split(documents_df, tokenizer_path(TOKENIZER_FILE), 4), 4
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(row.offsets for row in sequences.values()) == [[0], [0], [0, 3]]
    for row in packed_df.collect():
        assert (
            sequences[row.sequence_id].ids[
                4 * row.offset : 4 * (row.offset + row.length)
            ]
            == row.ids
        )
    with pytest.raises(ValueError, match="encodes white space"):
        tokenize_and_split(documents_df, tokenizer_path("byte_bpe_50k.json"))


def test_empty_input_returns_empty_plan(spark, corpus):
    assert packing_plan(spark, corpus()).collect() == []

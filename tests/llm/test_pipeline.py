"""Test the corpus pipeline end to end with documents designed to exercise each stage."""

import random
import struct
from pathlib import Path
from urllib.parse import urlparse

from tokenizers import Tokenizer

import corpus_pipeline
from ringsieve.llm.packing import TOKENIZER_FILE, assemble_sequences
from ringsieve.session import get_shared_folder
from tests.llm.corpus import SCHEMAS, tokenizer_path


def make_random_text(seed, num_words=30):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghjkmnpqrstvwxz", k=4)) for _ in range(num_words)
    )


def test_each_stage_processes_previous_stage_output(spark, corpus, tmp_path):
    toxic_docs = {
        doc_id: f"{make_random_text(doc_id)} you idiot" for doc_id in range(20)
    }
    clean_docs = {doc_id: make_random_text(doc_id) for doc_id in range(20, 200)} | {
        200: make_random_text(200, 220_000)
    }
    # The password is fake test data.
    edge_case_docs = {
        300: make_random_text(0),
        301: f"{make_random_text(301)}\n{clean_docs[20]} again",
        302: clean_docs[21],
        303: clean_docs[22].replace(" ", "\n"),
        304: f"{make_random_text(304)} password=hunter2hunter2",
        305: None,
        306: "",
    }
    rows = [
        *(toxic_docs | clean_docs | edge_case_docs).items(),
        (23, clean_docs[23]),
        (None, make_random_text(400)),
    ]
    documents = [
        (doc_id, text, "en", None, None if text is None else len(text))
        for doc_id, text in rows
    ]
    input_dir = corpus(
        documents=documents,
        labels=[(doc_id, int(doc_id in toxic_docs)) for doc_id in range(200)],
    )

    def snapshot_session_state():
        scratch_dir, (conf_key, _) = (
            Path(urlparse(get_shared_folder(spark)).path),
            corpus_pipeline.ARROW_BATCH_SIZE_CONF,
        )
        return {
            *scratch_dir.glob("table-*"),
            *scratch_dir.glob("step-*"),
        }, spark.conf.get(conf_key)

    initial_state = snapshot_session_state()
    plan_df = corpus_pipeline.run_pipeline(spark, input_dir, str(tmp_path / "stages"))
    assert snapshot_session_state() == initial_state

    expected_ids = {doc_id for doc_id, _ in rows}
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(toxic_docs), {302}, {303, 306}, set()]
    ):
        stage_df = spark.read.parquet(str(tmp_path / "stages" / stage_name))
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{input_dir}/documents.parquet").dtypes
        )
        expected_ids -= dropped_ids
        assert {row.doc_id for row in stage_df.collect()} == expected_ids
    expected_edge_cases = {
        300: make_random_text(0),
        301: make_random_text(301),
        304: f"{make_random_text(304)} password=[REDACTED]",
        305: None,
        None: make_random_text(400),
    }
    assert (
        stage_df.count() == len(expected_ids)
        and {row.doc_id: row.text for row in stage_df.collect()}
        == clean_docs | expected_edge_cases
    )
    assert all(
        row.n_chars == (row.text and len(row.text)) for row in stage_df.collect()
    )
    assert {row.doc_id for row in plan_df.collect()} == expected_ids


def test_extra_columns_with_colliding_names_pass_through(spark, corpus):
    extra_columns = [
        "row",
        "rest",
        "clean",
        "identity",
        "score",
        "n_removed",
        "fingerprint",
        "length",
    ]
    documents_df = spark.createDataFrame(
        [(1, "some text", 9, *extra_columns)],
        ["doc_id", "text", "n_chars", *extra_columns],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert (
            stage(spark, documents_df, corpus()).first().asDict()
            == documents_df.first().asDict()
        )
    assert (
        corpus_pipeline.pack_sequences(spark, documents_df, corpus()).first().length
        == 3
    )


def test_packing_stage_output_includes_token_ids(spark, corpus):
    texts = ["the longer of the two texts comes first", "a short one"]
    documents_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_path(TOKENIZER_FILE)))
    token_ids = [
        token
        for text in texts
        for token in [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
    ]
    sequences = assemble_sequences(
        corpus_pipeline.pack_sequences(spark, documents_df, corpus())
    ).collect()
    assert [row.ids for row in sequences] == [
        struct.pack(f"<{len(token_ids)}I", *token_ids)
    ]


def test_all_stages_handle_empty_corpus(spark, corpus, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, corpus(), str(tmp_path / "stages")
        ).collect()
        == []
    )
    assert (
        spark.read.parquet(str(tmp_path / "stages" / "secret_scan")).columns
        == SCHEMAS["documents"].names
    )

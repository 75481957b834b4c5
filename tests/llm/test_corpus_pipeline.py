"""Test the corpus pipeline by running each stage on the previous stage's output."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from jobtide.llm.queries import read_table, get_vocabulary_path
from jobtide.llm.tasks import checkpoint
from jobtide.operators.frames import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_near_duplicate,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_table_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ORIGINAL_TEXT = generate_text(300, 1)
# The credential below is fake.
INJECTED_DOCUMENTS = {
    -1: ORIGINAL_TEXT,
    -2: make_near_duplicate(ORIGINAL_TEXT, 2, 1),
    -3: ORIGINAL_TEXT,
    -4: "use password = not-a-real-password here",
    **dict(enumerate(EDGE_CASE_TEXTS, -20)),
    None: "without an id",
}


@pytest.fixture(scope="module")
def steps(spark, data_dir):
    """Return the input rows and each stage's output rows, keyed by stage name."""
    rows = [
        (doc_id, text, None, None, text and len(text) or 0)
        for doc_id, text in INJECTED_DOCUMENTS.items()
    ]
    injected_df = literal_table(spark, rows + rows[:4], DOCUMENTS_SCHEMA)
    docs_df = with_conflicting_columns(
        read_table(spark, data_dir, "documents").union(injected_df)
    )
    results = {"input": collect_rows(docs_df)}
    for name, stage in corpus_pipeline.STAGES:
        output_df = checkpoint(stage(spark, docs_df, data_dir))
        assert name == "bpe" or output_df.dtypes == docs_df.dtypes
        results[name], docs_df = collect_rows(output_df), output_df
    return results


def ids(rows):
    return {row["doc_id"] for row in rows}


def test_drops_toxic_documents_and_keeps_clean_documents(steps, data_dir):
    labels = read_table_rows(data_dir, "labels")
    retained_ids = ids(steps["toxicity"])
    toxic_ids, clean_ids = (
        ids(row for row in labels if row["toxic"] == value) for value in (1, 0)
    )
    assert len(toxic_ids - retained_ids) >= 0.8 * len(toxic_ids)
    assert len(clean_ids & retained_ids) >= 0.99 * len(clean_ids)
    assert retained_ids >= set(INJECTED_DOCUMENTS)


def test_keeps_one_document_per_duplicate_group(steps):
    retained_ids = [row["doc_id"] for row in steps["near_duplicates"]]
    assert len(retained_ids) == len(set(retained_ids))
    assert set(INJECTED_DOCUMENTS) - set(retained_ids) == {-1, -2}


def test_redacts_secrets_without_dropping_documents(steps):
    before = {row["doc_id"]: row for row in steps["near_duplicates"]}
    after = {row["doc_id"]: row for row in steps["secrets"]}
    assert before.keys() == after.keys()
    assert (after[-4]["text"], after[-4]["n_chars"]) == (
        "use password = [REDACTED] here",
        30,
    )
    assert all(
        row == before[doc_id] or "[REDACTED]" in row["text"]
        for doc_id, row in after.items()
    )


def test_mixing_downsamples_and_bpe_encodes_every_sampled_document(steps):
    assert ids(steps["bpe"]) == ids(steps["mixing"]) < ids(steps["secrets"])
    assert 0.45 < len(steps["mixing"]) / len(steps["secrets"]) < 0.7
    reference_tokenizer = Tokenizer.from_file(get_vocabulary_path())
    for row in steps["bpe"]:
        assert (
            row["ids"]
            == reference_tokenizer.encode(
                row["text"] or "", add_special_tokens=False
            ).ids
        )


def test_pipeline_handles_empty_input_tables(spark, tmp_path):
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "labels": "doc_id bigint, toxic int",
    }.items():
        literal_table(spark, [], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

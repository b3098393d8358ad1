from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from furrow.llm.queries import read_table
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_texts,
    random_text,
    read_rows,
    split_words,
)

PASSAGE = random_text(50, 80)


def planted(data_dir):
    """Return synthetic cases for each pipeline stage as (doc_id, input text, expected output text)."""
    texts = dict(read_rows(data_dir, "documents", "doc_id", "text"))
    toxic_text = " ".join(
        texts[doc_id][:400]
        for doc_id, is_toxic in read_rows(data_dir, "labels", "doc_id", "toxic")
        if is_toxic
    )
    return [
        (5000, toxic_text, ""),
        (5001, random_text(51, 30), ""),
        (5002, random_text(51, 30), random_text(51, 30)),
        (5003, random_text(52, 30), random_text(52, 30)),
        (5004, random_text(52, 30).upper(), ""),
        (
            5005,
            f"{random_text(53, 200)} {PASSAGE}",
            f"{random_text(53, 200)} {PASSAGE}",
        ),
        (5006, f"{PASSAGE} {random_text(54, 200)}", random_text(54, 200)),
        (5007, random_text(55, 3000), random_text(55, 3000)),
    ]


@pytest.mark.side_by_side("name")
@pytest.mark.parametrize("name", ["planted", "empty"])
def test_pipeline_applies_each_stage_and_retains_most_other_documents(
    spark, typical, tmp_path, name
):
    cases = planted(typical) if name == "planted" else []
    base_corpus = (
        make_edge_case_texts() + read_rows(typical, "documents", "doc_id", "text")[20:]
        if cases
        else []
    )
    documents = make_documents_df(spark, base_corpus + [case[:2] for case in cases])
    documents = documents.withColumns(
        {"source": (F.col("doc_id") % 7).cast("string"), "n_chars": F.length("text")}
    )
    documents.write.parquet(str(tmp_path / name / "documents.parquet"))
    read_table(spark, typical, "labels").filter("doc_id >= 20").write.parquet(
        str(tmp_path / name / "labels.parquet")
    )

    chunks = sorted(
        corpus_pipeline.run(spark, str(tmp_path / name)).collect(),
        key=lambda row: row.piece,
    )
    for doc_id, _, expected_text in cases:
        assert split_words(
            "".join(row.text for row in chunks if row.doc_id == doc_id)
        ) == split_words(expected_text)
    assert len({row.doc_id for row in chunks}) >= 0.7 * len(base_corpus)

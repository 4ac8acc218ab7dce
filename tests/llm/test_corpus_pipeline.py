"""Each stage of the corpus pipeline on small tables whose columns have names that the operators use."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tagmart.session import new_work_dir

OTHERS = ["kept", "chance", "expected_grade", "n_lines", "n_dropped", "secrets", "_rated", "document", "row"]
COLUMNS = ", ".join(["doc_id long", "text string", *[f"`{c}` string" for c in OTHERS]])
PROSE = [" ".join(f"word{n * 90 + i}" for i in range(90)) for n in range(4)]


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up documents (a copy, a shared line, a credential, missing and blank texts, a missing id) without labels."""
    texts = [(1, PROSE[0]), (2, PROSE[0]), (3, PROSE[1] + "\nA line that two documents share"), (4, PROSE[2] + "\na line that two documents share ")]
    texts += [(5, PROSE[3] + ' token = "abc123XY"'), (6, None), (7, " \n"), (None, "no id"), (8, ""), (8, "")]
    path = new_work_dir(spark, "test-corpus")
    docs = spark.createDataFrame([(i, text, *OTHERS) for i, text in texts], COLUMNS)
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_do_their_work(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns, name
        path = new_work_dir(spark, "test-stage")
        result.write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.select(*[f"`{c}`" for c in OTHERS]).distinct().collect() == [tuple(OTHERS)], name
    left = {row["doc_id"]: row["text"] for row in docs.collect()}
    assert 1 in left and 2 not in left
    assert left[3].count("\n") == 1 and "\n" not in left[4]
    assert "abc123XY" not in left[5] and left[5].startswith(PROSE[3])
    assert left[None] == "no id"


def test_no_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name

from __future__ import annotations

import pytest

from roadpulse.cli import main
from roadpulse.llm.__main__ import JOBS
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(20, generate_text(1, 50))] * 2,
    (20, "same id"),
    (None, "no id"),
]


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (
            [(*row, "xx") for row in ROWS],
            "doc_id long, text string, lang string",
        ),
        "labels": ([(0, 0), (3, None), (20, 1)], "doc_id long, quality int"),
        "benchmark": (
            [(1, generate_text(1, 20)), (2, None)],
            "item_id long, text string",
        ),
    }
    for name, rows_and_schema in tables.items():
        make_documents(spark, *rows_and_schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("job", [name for name in JOBS if name != "nearest_embeddings"])
def test_job_outputs_one_row_per_input_row_on_edge_case_corpus(
    spark, odd_corpus, tmp_path, job
):
    main([job, "--data", odd_corpus, "--save", f"{tmp_path}/result"], JOBS)
    ids = [row.doc_id for row in spark.read.parquet(f"{tmp_path}/result").collect()]
    assert sorted(ids, key=str) == sorted((doc_id for doc_id, _ in ROWS), key=str)

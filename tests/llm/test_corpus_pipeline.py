from __future__ import annotations

import corpus_pipeline
from roadpulse.llm.pieces import PieceCodec
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text

BENCHMARK_ITEM = generate_text(1001, 30)


def write_inputs(spark, data_dir, rows):
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(160)]
    make_documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    make_documents(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark = make_documents(
        spark, [(1, BENCHMARK_ITEM), (2, None)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages_and_retains_clean_documents(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 400) for doc_id in range(100)}
    low_quality = {
        doc_id: generate_text(doc_id, 400).replace(" ", "$$$ ")
        for doc_id in range(100, 170)
    }
    # The password is a fake test value.
    injected = {
        200: clean[7],
        201: clean[8] + " end",
        202: f"{generate_text(202, 200)} {BENCHMARK_ITEM} {generate_text(302, 200)}",
        203: f"{generate_text(203, 400)} password=not-a-real-one",
    }
    data_dir = write_inputs(
        spark, tmp_path / "in", (clean | low_quality | injected).items()
    )
    result = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    decoded = dict(result.select("doc_id", PieceCodec.load().decode("ids")).collect())
    assert decoded == clean | {
        203: injected[203].replace("not-a-real-one", "[REDACTED]")
    }
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [df.count() for df in stage_outputs] == [104, 102, 101, 101, 101]


def test_stages_handle_edge_case_rows_and_preserve_columns(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "x"),
        (None, "no id"),
        (50, generate_text(1, 200_000)),
    ]
    data_dir = write_inputs(spark, tmp_path, rows)
    docs = make_documents(spark, rows)
    results = [stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(result.columns == docs.columns for result in results[:-1])
    assert [len(result.collect()) for result in results] == [11, 8, 11, 11, 11]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [])).collect() == []

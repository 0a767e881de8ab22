"""Convert raw documents into token ids for language model training.

Each stage consumes the full output of the previous one, and all but the last preserve the document
columns. Null texts are treated as empty, extra columns pass through, and empty input produces empty
output. See the individual operators for details.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from roadpulse.llm.credentials import redact_secrets
from roadpulse.llm.decontamination import index_benchmark
from roadpulse.llm.jobs import quality_model, read_documents
from roadpulse.llm.pieces import PieceCodec
from roadpulse.llm.simhash import drop_near_duplicates
from roadpulse.session import build_session
from roadpulse.sources.sinks import read_parquet
from roadpulse.sources.storage import Location, create_scratch_folder
from roadpulse.sources.tables import read_source_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table."""
    return quality_model(docs, sf_dir).accepted(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return index_benchmark(read_source_table(spark, sf_dir, "benchmark")).clean(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in each document and recompute ``n_chars`` if present."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into verified SentencePiece ids."""
    return PieceCodec.load().encode(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` in ``sf_dir``, materializing each stage as Parquet.

    Args:
        output_path: parent of the per-stage directories, which must not exist yet. If omitted,
            stage outputs are kept in the shared scratch directory until the application ends.
    """
    output_dir = (
        Location(spark, output_path)
        if output_path
        else create_scratch_folder(spark, "corpus")
    )
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet((output_dir / name).path)
        docs = read_parquet(output_dir / name, stage_df.schema)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables, arguments.output)

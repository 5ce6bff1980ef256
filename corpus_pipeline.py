"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, regardless of their names, and empty input produces empty output. Long texts are never
truncated. From the second stage on, rows with a null ``doc_id`` are dropped and the rest are deduplicated on it.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.decontamination import drop_contaminated
from courtline.llm.packing import pack_documents
from courtline.llm.quality import filter_by_quality
from courtline.llm.queries import SEQUENCE_TOKENS, read_documents, sequence_encoding
from courtline.llm.simhash import drop_near_duplicates
from courtline.llm.substring_dedup import deduplicate_passages
from courtline.session import build_session
from courtline.sources.tables import scan_table
from courtline.storage.filesystem import join_path, glob_paths
from courtline.storage.scratch import scratch_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including those with null or empty text."""
    return filter_by_quality(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages duplicated from an earlier document, and drop documents with no remaining content.

    Null, empty and short texts contain no passages and pass through unchanged.
    """
    return deduplicate_passages(docs)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a text window from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, scan_table(spark, sf_dir, "benchmark"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk with its token ids and sequence position. Null or empty text yields only the EOS token."""
    packed_df = pack_documents(docs, sequence_encoding(), SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table, checkpointing each output as Parquet for the next stage.

    Output goes to a new scratch directory by default. Pass the ``work_dir`` of an interrupted run over the same
    input to resume it, skipping the completed stages.
    """
    work_dir = work_dir or scratch_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = join_path(work_dir, name)
        if not glob_paths(spark, stage_dir, "*/_SUCCESS"):
            attempt = len(glob_paths(spark, stage_dir, "*"))
            stage(spark, docs, sf_dir).write.parquet(
                join_path(stage_dir, f"attempt-{attempt}")
            )
        successful_attempt = glob_paths(spark, stage_dir, "*/_SUCCESS")[0].removesuffix(
            "/_SUCCESS"
        )
        docs = spark.read.parquet(join_path(stage_dir, successful_attempt))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("work_dir", help="folder for the result of every stage")
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.work_dir)

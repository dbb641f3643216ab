"""Pipeline that turns a crawled corpus into packed training sequences.

Each stage consumes the previous stage's output and checkpoints its result as Parquet under
``spark.checkpoint.dir``, so losing an executor recomputes at most one stage.

Every stage tolerates nulls and duplicates. Null text is treated as empty and dropped by the first
stage, and the second stage deduplicates rows. Null IDs sort last; a null language or source forms
its own group. Extra columns of any name pass through to the packing stage, and empty input
produces empty output.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfworth.llm import plans
from shelfworth.llm.encoding import get_tokenizer_path
from shelfworth.llm.jaccard_join import drop_near_duplicates
from shelfworth.llm.mixing import DataMixture
from shelfworth.llm.packing import pack_documents, assemble_sequences
from shelfworth.llm.quality_rules import filter_by_quality
from shelfworth.llm.tables import store
from shelfworth.llm.window_dedup import drop_repeated_windows
from shelfworth.session import create_spark_session
from shelfworth.sources.scratch import release


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive or fail the checks for their language."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a lower-ID document, and drop documents left empty."""
    return _update_char_count(drop_repeated_windows(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target and return documents in training order."""
    return _update_char_count(DataMixture(docs, plans.MIXTURE_CONFIG).documents())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token IDs and position."""
    return pack_documents(
        docs, get_tokenizer_path(plans.TRAINING_TOKENIZER), plans.PACKING_CONFIG
    )


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = plans.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    chunks = run(create_spark_session("corpus pipeline"), args.corpus)
    assemble_sequences(chunks, plans.PACKING_CONFIG).write.parquet(args.output)


if __name__ == "__main__":
    main()

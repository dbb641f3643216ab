"""Query plans that apply each corpus operator, with production settings, to a folder of tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfworth.joins import skew_aware_join
from shelfworth.llm import quality_rules, site_quality
from shelfworth.llm.encoding import get_tokenizer_path
from shelfworth.llm.jaccard_join import cluster_near_duplicates
from shelfworth.llm.licenses import fit_license_classifier, scan_licenses
from shelfworth.llm.mixing import DataMixture, MixtureConfig
from shelfworth.llm.neighbours import find_nearest_neighbours
from shelfworth.llm.packing import PackingConfig, pack_documents
from shelfworth.llm.suffix_dedup import remove_repeated_bytes
from shelfworth.llm.tables import store
from shelfworth.llm.token_counts import Vocabulary, count_tokens
from shelfworth.llm.window_dedup import remove_repeated_windows
from shelfworth.llm.words import WORD_PATTERN

MIXTURE_CONFIG = MixtureConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)
PACKING_CONFIG = PackingConfig(end_id=1, length=2048)
TRAINING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus folder."""
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics after removing all repeated 200-byte substrings."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept_bytes) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the probability that each document is high quality from its text and site prior.

    A document takes the URL of a page whose path ends in its id. Unmatched documents fall back
    to their source as the host and their language as the path.
    """
    docs = read_table(spark, folder, "documents")
    classifier = site_quality.fit_text_classifier(
        docs, read_table(spark, folder, "labels")
    )
    url_doc_id = F.regexp_extract(
        F.try_parse_url("url", F.lit("PATH")), r"/(\d+)(/|\.\w+)?$", 1
    )
    pages_by_doc = read_table(spark, folder, "pages").groupBy(
        url_doc_id.try_cast("long").alias("doc_id")
    )
    scored = site_quality.score_texts(
        docs.select("doc_id", "text", "source", "lang"), classifier
    )
    with_sites = skew_aware_join(
        scored, pages_by_doc.agg(F.expr("min(url) AS url")), "doc_id", "left"
    ).select(
        "doc_id",
        F.coalesce(site_quality.url_host(F.col("url")), "source").alias("host"),
        F.coalesce(site_quality.url_path(F.col("url")), "lang").alias("path"),
        "text_quality",
    )
    return site_quality.pool_by_site(store(with_sites), classifier.base_rate)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    return DataMixture(read_table(spark, folder, "documents"), MIXTURE_CONFIG).usage()


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the confirmed licence families and candidate paragraphs for each document."""
    docs = read_table(spark, folder, "documents")
    scanned = scan_licenses(docs, fit_license_classifier(docs))
    return scanned.select("doc_id", "licenses", "findings")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, perplexities and whether it passes the quality rules."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return quality_rules.evaluate_quality(docs).drop("text", "lang")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each with an id divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation."""
    vocabulary = Vocabulary.from_sentencepiece(get_tokenizer_path(COUNTING_VOCABULARY))
    token_counts = count_tokens(read_table(spark, folder, "documents"), vocabulary)
    return token_counts.select("doc_id", "lang", "source", "n_tokens")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and its checksum."""
    docs = read_table(spark, folder, "documents")
    return pack_documents(
        docs, get_tokenizer_path(TRAINING_TOKENIZER), PACKING_CONFIG
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics after removing 13-word windows seen in a lower-id document."""
    deduplicated = remove_repeated_windows(read_table(spark, folder, "documents"))
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0)
    return deduplicated.select("doc_id", "n_removed", words.alias("kept")).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    clusters = cluster_near_duplicates(read_table(spark, folder, "documents"))
    return clusters.select("doc_id", "class_id", "n_links", "class_size")

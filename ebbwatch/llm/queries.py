"""Queries that run each operator on a full table in a data directory and return compact results.

Tokenizer files are loaded from `tokenizer_dir` if given, otherwise from the directory set in the
`TOKENIZER_DIR` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from ebbwatch.llm import (
    byte_bpe,
    embedding_dedup,
    licenses,
    mixing,
    near_dedup,
    quality_rules,
    substring_dedup,
    token_files,
    toxicity,
    warc,
)
from ebbwatch.sources.storage import locate, make_scratch_path
from ebbwatch.sources.tables import read_parquet

END_OF_DOCUMENT_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5

# Files in this size range (bytes) usually have one row group but are slow to process in one task.
_UNSPLIT_SIZE_RANGE = range(2**22, 2**27)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table, repartitioning mid-sized files Spark won't split across all cores."""
    path = f"{data_dir}/{table}.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    df = read_parquet(spark, path)
    fs, hadoop_path = locate(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return (
        df.repartition(parallelism)
        if status.isFile() and status.getLen() in _UNSPLIT_SIZE_RANGE
        else df
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> byte_bpe.Vocabulary:
    return byte_bpe.Vocabulary.from_file(
        _tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )


def is_held_out() -> Column:
    """Flag the 25% of document IDs held out from toxicity model training as a test set."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def fit_default_toxicity_model(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    return toxicity.fit_toxicity(documents, labels.filter(~is_held_out()))


def plan_default_mix(documents: DataFrame) -> mixing.MixPlan:
    return mixing.plan_mix(
        documents, mixing.round_robin_weights(*SOURCE_WEIGHTS), [MIX_BUDGET]
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and connected component at a 0.9 cosine similarity threshold."""
    return embedding_dedup.find_embedding_duplicates(
        read(spark, data_dir, "embeddings")
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token IDs and decoded bytes."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    return byte_bpe.encode(
        documents, load_default_vocabulary(tokenizer_dir), decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def rans_token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to token files and read back each document's offset, length and checksum."""
    documents = read(spark, data_dir, "documents")
    scratch_dir = make_scratch_path(spark, "token-files")
    tokenizer_path = _tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    token_files.write_token_files(
        documents, scratch_dir, tokenizer_path, END_OF_DOCUMENT_ID
    )
    tokens_df = token_files.read_token_files(spark, scratch_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices and its most restrictive license."""
    return licenses.scan_licenses(read(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = fit_default_toxicity_model(
        documents, read(spark, data_dir, "labels")
    ).score(documents)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_decision_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base and learned rules."""
    documents = read(spark, data_dir, "documents")
    rules = quality_rules.learn_quality_rules(
        documents, read(spark, data_dir, "labels")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated_df = quality_rules.apply_quality_rules(documents, rules)
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rule"
    )


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a 0.8 similarity threshold."""
    clusters_df = near_dedup.cluster_near_duplicates(read(spark, data_dir, "documents"))
    return clusters_df.select("doc_id", "class_id", "kept")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats after removing all 50-byte substrings seen in earlier documents."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = zeroifnull(octet_length("text")).cast("bigint")
    return substring_dedup.remove_duplicate_substrings(documents).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a mix 1.5 times the corpus size."""
    documents = read(spark, data_dir, "documents")
    assigned_df = plan_default_mix(documents).assign(documents, MIX_BUDGET)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return assigned_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files with deduplicated payloads and read back each page's record."""
    scratch_dir = make_scratch_path(spark, "archives")
    warc.write_pages(read(spark, data_dir, "pages"), scratch_dir)
    records_df = warc.read_chunks(spark, scratch_dir).filter(col("chunk_no") == 0)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR to it."
        )
    return os.path.join(tokenizer_dir, name)

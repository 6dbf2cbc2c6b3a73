"""Corpus preprocessing: toxicity filtering, two deduplication passes, mixing and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes
the full output of the previous stage. All but the last preserve the columns of `documents`.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, sha2, size, when

from ebbwatch.llm import byte_bpe, near_dedup, queries, substring_dedup
from ebbwatch.session import start_session
from ebbwatch.sources import storage
from ebbwatch.sources.tables import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on `labels`. Null text is treated as empty."""
    return queries.fit_default_toxicity_model(
        docs, queries.read(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster and per ID. All rows with a null ID are kept."""
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings that occur in an earlier document, and drop documents that become empty.

    `n_chars` is recomputed for modified text. Null and empty input texts pass through unchanged.
    """
    input_columns = docs.columns
    preserved_names = {name: name for name in ("doc_id", "text", "n_chars")}
    renamed_df = docs.toDF(
        *(
            preserved_names.get(name, f"column_{i}")
            for i, name in enumerate(input_columns)
        )
    )
    deduped_df = substring_dedup.remove_duplicate_substrings(
        renamed_df, whole_characters=True
    )
    is_modified = size("removed") > 0
    remaining_text = col("kept").cast("string")
    updated_columns = {
        name: when(is_modified, value).otherwise(col(name))
        for name, value in {
            "text": remaining_text,
            "n_chars": length(remaining_text),
        }.items()
        if name in input_columns
    }
    filtered_df = deduped_df.filter(~is_modified | (length("kept") > 0))
    return (
        filtered_df.withColumns(updated_columns)
        .select(renamed_df.columns)
        .toDF(*input_columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times so that every source, including null, meets its target."""
    return queries.plan_default_mix(docs).take(docs, queries.MIX_BUDGET)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs and add a round-trip check. Null text has no tokens."""
    hashed_df = docs.withColumn("text_sha256", sha2(coalesce("text", lit("")), 256))
    tokens = byte_bpe.encode(hashed_df, queries.load_default_vocabulary(), decoded=True)
    round_trips = sha2("decoded", 256) == col("text_sha256")
    return tokens.withColumn("round_trips", round_trips).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet for the next stage to read.

    Output goes to `run_dir`, which defaults to a new path in the session's shared directory.
    Rerunning with the same `run_dir` resumes after the last completed stage.
    """
    run_dir = run_dir or storage.make_scratch_path(spark, "corpus")
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{run_dir}/{name}"
        if not storage.exists(spark, f"{path}/_SUCCESS"):
            write_table(stage(spark, docs, sf_dir), path, overwrite=True)
        docs = spark.read.parquet(path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Preprocess and tokenize documents, and print the output row count of each stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument(
        "run_dir", help="gets a table per stage; name it again to resume a run"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or start_session()
    run(spark, args.data_dir, args.run_dir)
    for name, _ in STAGES:
        print(f"{name}: {spark.read.parquet(f'{args.run_dir}/{name}').count()} rows")


if __name__ == "__main__":
    main()

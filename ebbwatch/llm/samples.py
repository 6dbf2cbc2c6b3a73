"""Size-limited samples of labelled documents for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, xxhash64

from ebbwatch.operators.skew import SkewAwareLookup
from ebbwatch.operators.stacking import count_keys, is_in_all_frames


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Sample at most `sample_size` documents by id hash, returning `doc_id`, `text` and `label`.

    Excludes labels other than 0 and 1, null ids and ids with conflicting labels. Texts are
    deduplicated per label so that heavily duplicated documents do not dominate the sample.
    """
    non_null_labels_df = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    dfs = [
        non_null_labels_df.filter(col("label").isin(0, 1)),
        documents.select("doc_id"),
    ]
    id_counts_df = count_keys(dfs, "doc_id", avg("label").alias("label"))
    eligible_df = id_counts_df.filter(is_in_all_frames(dfs) & col("label").isin(0, 1))
    sampled_df = eligible_df.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_size)
    lookup = SkewAwareLookup(
        sampled_df.select("doc_id", col("label").cast("int")), "doc_id"
    )
    joined_df = lookup.join(documents.select("doc_id", "text"), "inner")
    texts_df = joined_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return texts_df.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))

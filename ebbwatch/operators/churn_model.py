"""Churn probability from logistic regression, a more granular measure than risk points."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    least,
    lit,
    log1p,
    lower,
    signum,
    trim,
)

from ebbwatch.functions.columns import case_when, alias_columns
from ebbwatch.functions.segments import segment_name, segment_no
from ebbwatch.sources.storage import checkpoint
from ebbwatch.vocabulary import ACTIVE, CHURNED

# Maps billing export columns to the customer table columns that the model reads.
_ACCOUNT_COLUMN_MAPPING = {
    "senior_citizen": "senior",
    "tenure": "months_subscribed",
    "monthly_charges": "monthly_cost",
    "contract": "contract_type",
}

PROBABILITY_BANDS = 10

# Value imputed for a null tenure.
_TYPICAL_TENURE = 24

_NUM_HASHED_FEATURES = 2**12

# L2 regularization strength, expressed as a prior sample size in customers.
_PRIOR_CUSTOMERS = 10


def to_customer_schema(accounts: DataFrame) -> DataFrame:
    """Rename the billing export's features and encode churn to match the customer table."""
    churn = case_when(
        [(col("churn") == "Yes", CHURNED), (col("churn") == "No", ACTIVE)]
    )
    return accounts.withColumnsRenamed(_ACCOUNT_COLUMN_MAPPING).withColumn(
        "churn", churn
    )


def with_churn_probability(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `churn_probability` to the accounts, training on customers with a known churn status.

    Customers with identical features and label are aggregated into one weighted training row.
    Categorical features are hashed, so a null or unseen value contributes nothing. If the training
    data has only one class, that class is the prediction. If it is empty, the prediction is 0.5.
    """
    features = _feature_columns()
    labelled = customers.filter(isnotnull("churn"))
    train_df = checkpoint(labelled.groupBy(*alias_columns(features), "churn").count())
    total, churned = train_df.agg(
        F.sum("count"), F.sum(col("count") * col("churn"))
    ).first()
    if not churned or churned == total:
        return accounts.withColumn(
            "churn_probability", lit(churned / total if total else 0.5)
        )

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        labelCol="churn", weightCol="count", regParam=_PRIOR_CUSTOMERS / total
    )
    model = regression.fit(hasher.transform(train_df))
    scored = model.transform(hasher.transform(accounts.withColumns(features)))
    # Round off floating-point noise caused by the summation order of the training rows.
    probability = F.round(vector_to_array(col("probability"))[1], 6)
    return scored.select(*accounts.columns, probability.alias("churn_probability"))


def build_calibration_table(
    scored: DataFrame, num_bands: int = PROBABILITY_BANDS
) -> DataFrame:
    """Compare predicted and observed churn rates in equal-width bands of `churn_probability`."""
    probability = col("churn_probability")
    label = col("churn")
    band = least(floor(probability * num_bands), lit(num_bands - 1))
    return (
        scored.filter(label.isNotNull())
        .groupBy((band / num_bands).alias("probability_from"))
        .agg(
            count("*").alias("accounts"),
            avg(probability).alias("predicted_rate"),
            avg(label).alias("churn_rate"),
            avg((probability - label) ** 2).alias("mean_squared_error"),
        )
    )


def _feature_columns() -> dict[str, Column]:
    categorical_features = {
        f"{name}_value": lower(trim(col(name).cast("string")))
        for name in ("gender", "senior", "contract_type", "payment_method")
    }
    months = coalesce("months_subscribed", lit(_TYPICAL_TENURE))
    return {
        **categorical_features,
        "charge_band": segment_name(segment_no("charge")),
        "log_tenure": signum(months) * log1p(F.abs(months.cast("double"))),
    }

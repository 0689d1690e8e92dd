"""Logistic regression for propensity scoring."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.storage.scratch import materialize

NUM_HASHED_FEATURES = 2**14


def predict_probabilities(
    train_df: DataFrame,
    scoring_df: DataFrame,
    label_col: str,
    features: dict[str, Column],
    score_col: str,
    shrinkage: float = 5.0,
) -> DataFrame:
    """Fit on ``train_df`` and add ``score_col`` to ``scoring_df``: the probability that boolean ``label_col`` is true.

    String features are categorical and hashed, so the model size is fixed and unseen values need no
    special handling; numeric features should be scaled to about [-1, 1]. Nulls are ignored.
    ``shrinkage`` is the precision of a normal prior on each weight: it regularises rare categories and has
    less effect as the data grows. If either class has no examples, every row gets the smoothed base rate.
    """
    row_count, positive_count = train_df.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if positive_count in (0, row_count):
        return scoring_df.withColumn(
            score_col, F.lit((positive_count + 1) / (row_count + 2))
        )

    input_cols = {f"_{name}": value for name, value in features.items()}
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES,
        inputCols=list(input_cols),
        outputCol="features",
    )
    # Aggregate identical examples into weighted rows so that each iteration reads far fewer rows.
    examples = (
        train_df.withColumns(input_cols)
        .groupBy(*input_cols, F.col(label_col).cast("int").alias("label"))
        .count()
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=shrinkage / row_count,
        standardization=False,
        maxIter=25,
    )
    model = estimator.fit(hasher.transform(materialize(examples)))
    predictions = model.transform(hasher.transform(scoring_df.withColumns(input_cols)))
    return predictions.select(
        *scoring_df.columns, vector_to_array(F.col("probability"))[1].alias(score_col)
    )

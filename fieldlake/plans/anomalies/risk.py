"""Anomaly risk model for visits, used to prioritize the riskiest ones for review.

The model is a logistic regression on five categorical features: worker, study visit, duration,
start hour and household size.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, hour, lit

from fieldlake.functions.dates import MICROS_PER_SECOND, micros_between
from fieldlake.sources.workspace import materialize

_NUM_HASHED_FEATURES = 2**14

# L2 regularization strength, in visits: shrinks workers with few visits toward the average.
_PRIOR_VISITS = 3.0

_MINUTE_BANDS = (0, 3, 5, 7, 9, 12, 20, 40)
_HOUSEHOLD_BANDS = (3, 5, 7)


def _bucketize(value: Column, bounds: tuple[int, ...]) -> Column:
    return sum((value >= bound).cast("int") for bound in bounds)


def _categorical_features() -> dict[str, Column]:
    """Return the categorical feature expressions by name, treating null as its own category."""
    duration_minutes = micros_between(col("start_time"), col("end_time")) / (
        60 * MICROS_PER_SECOND
    )
    features = {
        "by_worker": col("wid"),
        "by_visit": col("visit"),
        "by_length": _bucketize(duration_minutes, _MINUTE_BANDS),
        "by_hour": hour("start_time"),
        "by_household": _bucketize(col("num_members"), _HOUSEHOLD_BANDS),
    }
    return {
        name: coalesce(feature.cast("string"), lit("?"))
        for name, feature in features.items()
    }


def label_visits(visits: DataFrame, detections: DataFrame) -> DataFrame:
    """Add ``flagged``: whether any anomaly was reported on the visit."""
    flagged = detections.select("instance_key", lit(True).alias("flagged")).distinct()
    return visits.join(flagged, "instance_key", "left").fillna({"flagged": False})


def train_risk_model(labelled_visits: DataFrame, model_path: str) -> None:
    """Fit the model on labelled visits and save it.

    Visits with identical features and label are pre-aggregated into weighted rows, so the cost of
    each solver iteration does not grow with the table.
    """
    features = _categorical_features()
    # Add one row per label with all-null features, so the training set is never empty.
    placeholder_visits = labelled_visits.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("boolean").alias("flagged")
    )
    training_data = materialize(
        labelled_visits.unionByName(placeholder_visits, allowMissingColumns=True)
        .withColumns(features)
        .groupBy(*features, col("flagged").cast("double").alias("label"))
        .agg(count("*").alias("visits"))
    )
    hasher = FeatureHasher(
        inputCols=[*features], outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="visits",
        regParam=_PRIOR_VISITS / training_data.agg(F.sum("visits")).first()[0],
        standardization=False,
    )
    Pipeline(stages=[hasher, regression]).fit(training_data).write().overwrite().save(
        model_path
    )


def score_visits(visits: DataFrame, model_path: str) -> DataFrame:
    """Add ``risk``, the saved model's predicted probability that the visit will be flagged."""
    scored = PipelineModel.load(model_path).transform(
        visits.withColumns(_categorical_features())
    )
    return scored.select(
        *visits.columns, vector_to_array("probability")[1].alias("risk")
    )


def backtest_risk_model(
    visits: DataFrame, detections: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Train on visits before ``cutoff`` and return scores and true labels for all other visits."""
    is_training = (col("todays_date") < cutoff).eqNullSafe(True)
    train_risk_model(label_visits(visits.filter(is_training), detections), model_path)
    scored = score_visits(
        label_visits(visits.filter(~is_training), detections), model_path
    )
    return scored.select("instance_key", "flagged", "risk")

"""Detect weight entry errors that pass a fixed range check, such as 95 kg for a toddler.

At a given age, weight scales with the square of height. The model is therefore the median body mass
index (BMI) per age band. Using the median makes it robust to the outliers it has to detect.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    rint,
    when,
)

from fieldlake.operators.quantiles import (
    nearest_rank_percentile,
    build_ranked_histogram,
)
from fieldlake.sources.workspace import materialize

# Flag weights that are above or below the expected weight by more than this factor.
OUTLIER_FACTOR = 2

# Age bands are one year wide for children and five years wide for adults.
_ADULT_AGE = 20
_ADULT_BAND_YEARS = 5
_OLDEST_AGE = 80

# Fallback BMI when there is no training data.
_DEFAULT_BMI = 20.0

# Log BMI is quantized to this many steps per unit, giving a resolution of 0.1%.
_QUANTIZATION_STEPS = 1000

# Keeps the exponential positive and finite for extreme heights.
_MAX_EXPONENT = 700.0


def filter_valid_measurements(individuals: DataFrame) -> DataFrame:
    """Return distinct rows with a non-null age and a finite, positive height and weight."""

    def is_positive_finite(column: str) -> Column:
        return (col(column) > 0) & (col(column) < float("inf"))

    is_valid = (
        col("age_years").isNotNull()
        & is_positive_finite("height_cm")
        & is_positive_finite("weight_kg")
    )
    columns = ["parent_key", "repeat_no", "age_years", "height_cm", "weight_kg"]
    return individuals.filter(is_valid).select(*columns).distinct()


def _age_band() -> Column:
    age = least(greatest("age_years", lit(0)), lit(_OLDEST_AGE))
    return (
        when(age < _ADULT_AGE, age)
        .otherwise(age - age % _ADULT_BAND_YEARS)
        .alias("age_band")
    )


def _log_height_squared() -> Column:
    return 2 * (log("height_cm") - log(lit(100.0)))


def fit_weight_model(measurements: DataFrame) -> DataFrame:
    """Compute the median log BMI (``log_index``) per ``age_band``, returning at most 33 rows."""
    step = (
        rint((log("weight_kg") - _log_height_squared()) * _QUANTIZATION_STEPS)
        .cast("long")
        .alias("step")
    )
    histogram = build_ranked_histogram(
        measurements.select(_age_band(), step), ["age_band"], "step"
    )
    return histogram.groupBy("age_band").agg(
        (nearest_rank_percentile("step", 50) / _QUANTIZATION_STEPS).alias("log_index")
    )


def score_weights(measurements: DataFrame, model: DataFrame) -> DataFrame:
    """Predict weights and flag outliers. Unseen age bands fall back to the model's mean log BMI."""
    mean_log_bmi = model.agg(avg("log_index")).scalar()
    exponent = coalesce("log_index", mean_log_bmi, log(lit(_DEFAULT_BMI)))
    exponent = exponent + _log_height_squared()
    expected_kg = exp(
        least(greatest(exponent, lit(-_MAX_EXPONENT)), lit(_MAX_EXPONENT))
    )
    scored = (
        measurements.select("*", _age_band())
        .join(broadcast(model), "age_band", "left")
        .select(
            "parent_key", "repeat_no", "weight_kg", expected_kg.alias("expected_kg")
        )
    )
    is_plausible = col("weight_kg").between(
        col("expected_kg") / OUTLIER_FACTOR, col("expected_kg") * OUTLIER_FACTOR
    )
    return scored.withColumn("suspect", ~is_plausible)


def detect_weight_outliers(
    individuals: DataFrame, visits: DataFrame, cutoff: date
) -> DataFrame:
    """Fit the model on visits before ``cutoff`` and score all remaining measurements."""
    training_visits = visits.filter(col("todays_date") < cutoff).select(
        col("instance_key").alias("parent_key"), lit(True).alias("is_training")
    )
    measurements = materialize(
        filter_valid_measurements(individuals).join(
            training_visits, "parent_key", "left"
        )
    )
    model = materialize(fit_weight_model(measurements.filter("is_training")))
    return score_weights(measurements.filter(col("is_training").isNull()), model)

"""Estimate employee counts from facility attributes, for records that lack a usable count."""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.facilities import records as views
from wardledger.facilities.quality import has_employee_count
from wardledger.functions.arrays import sorted_set
from wardledger.models.features import prefix_tokens, with_features
from wardledger.operators.dedup import last_per_key
from wardledger.session import materialize

# Ridge penalty, expressed as a pseudo-count of facilities in which a token has no effect.
_PRIOR_FACILITIES = 5

# Counts that differ from the initial fit by a factor above e ** 2 (~7) are treated as placeholders.
_OUTLIER_DISTANCE = 2.0


def estimate_employee_counts(records: DataFrame) -> DataFrame:
    """Return each facility's employee count `estimate` alongside the count in its latest record.

    Facilities without a usable count go in the `missing` split. Of the others, those whose id ends
    in 0 or 5 are held out as `test`. The rest train a ridge regression of the log count on hashed
    services, labs and name tokens, which is then refitted with outliers removed.
    """
    latest = last_per_key(
        views.get_attributable_records(records), ["facility_id"], views.RECENCY_COLUMNS
    )
    split = (
        F.when(~has_employee_count(), "missing")
        .when(F.col("facility_id").rlike(r"[05]\z"), "test")
        .otherwise("train")
    )
    facilities = materialize(
        latest.select(
            "facility_id", split.alias("split"), "employee_count", _feature_tokens()
        )
    )
    estimate = F.round(F.expm1(F.greatest("prediction", F.lit(0.0))), 3).alias(
        "estimate"
    )
    return _with_prediction(facilities).select(
        "facility_id", "split", "employee_count", estimate
    )


def _feature_tokens() -> Column:
    words = F.regexp_extract_all(F.lower("facility_name"), F.lit(r"\p{L}+"), 0)
    return F.concat(
        prefix_tokens("service", views.service_set()),
        prefix_tokens("lab", sorted_set("labs.lab_name")),
        prefix_tokens("name", sorted_set(words)),
    ).alias("tokens")


def _with_prediction(facilities: DataFrame) -> DataFrame:
    features_df = with_features(facilities)
    train_df = features_df.filter("split = 'train'").withColumn(
        "label", F.log1p("employee_count")
    )
    if not (initial_model := _fit_ridge(train_df)):
        return facilities.withColumn("prediction", F.lit(0.0))
    abs_residual = F.abs(F.col("prediction") - F.col("label"))
    inliers = (
        initial_model.transform(train_df)
        .filter(abs_residual <= _OUTLIER_DISTANCE)
        .drop("prediction")
    )
    return (_fit_ridge(inliers) or initial_model).transform(features_df)


def _fit_ridge(train_df: DataFrame) -> LinearRegressionModel | None:
    train_count, label_stddev = train_df.agg(
        F.count("*"), F.stddev_pop("label")
    ).first()
    if not train_count:
        return None
    # Spark averages the loss and divides the penalty by the standard deviation of the labels.
    penalty = _PRIOR_FACILITIES * label_stddev / train_count
    ridge = LinearRegression(
        regParam=penalty, standardization=False, solver="l-bfgs", tol=1e-5
    )
    return ridge.fit(train_df)

"""Predict the probability that an accreditation term is not renewed, based on past expiries."""

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.facilities import records as views
from wardledger.functions.arrays import length_or_zero
from wardledger.models.features import prefix_tokens, with_features
from wardledger.models.fitting import fit_and_reload
from wardledger.operators.dedup import first_per_key
from wardledger.session import materialize

TRAIN = "train"
TEST = "test"
UPCOMING = "upcoming"

_ACCREDITATION_KEY = ["facility_id", *views.ACCREDITATION_KEY_COLUMNS]
_TERM_KEY = [*_ACCREDITATION_KEY, "valid_until"]
_NUMERIC_FEATURES = [
    "staff",
    "staff_is_placeholder",
    "service_count",
    "lab_count",
    "accreditation_count",
    "already_expired",
]

# The penalty doesn't scale with the data size, so rare accreditation bodies get the most shrinkage.
_REGULARIZATION = 2.0


def predict_lapse_risk(
    records: DataFrame, splits: Mapping[str, tuple[date, date]]
) -> DataFrame:
    """Predict `lapse_probability` for each term that expires within one of `splits`.

    `splits` maps `train`, `test` and `upcoming` to inclusive expiry date ranges. A past term is
    labelled `lapsed` if the same accreditation was never reported with a later expiry date. A
    logistic regression is fitted on the training split only. To prevent target leakage, features
    come only from the record that first reported each term.
    """
    terms = materialize(_build_labelled_terms(records, splits))
    is_train = F.col("split") == TRAIN
    lapse_count, train_count = (
        terms.filter(is_train).agg(F.count_if("lapsed"), F.count("*")).first()
    )
    if 0 < lapse_count < train_count:
        features_df = with_features(terms, _NUMERIC_FEATURES)
        regression = LogisticRegression(
            regParam=_REGULARIZATION / train_count, standardization=False, tol=1e-4
        )
        train_df = features_df.filter(is_train).withColumn(
            "label", F.col("lapsed").cast("double")
        )
        scored = fit_and_reload(regression, train_df).transform(features_df)
        scored = scored.withColumn("prediction", vector_to_array("probability")[1])
    else:
        # Fall back to Laplace's rule of succession when training data has fewer than two classes.
        scored = terms.withColumn(
            "prediction", F.lit((lapse_count + 1) / (train_count + 2))
        )
    probability = F.round("prediction", 6).alias("lapse_probability")
    return scored.select(*_TERM_KEY, "split", "lapsed", probability)


def _build_labelled_terms(
    records: DataFrame, splits: Mapping[str, tuple[date, date]]
) -> DataFrame:
    expiry = F.col("valid_until")
    min_expiry = min(start_date for start_date, _ in splits.values())
    accreditations = views.explode_accreditations(
        records,
        *views.RECENCY_COLUMNS[1:],
        F.when(_is_placeholder(), 0.0)
        .otherwise(F.log1p("employee_count"))
        .alias("staff"),
        _is_placeholder().alias("staff_is_placeholder"),
        _log1p_length("services").alias("service_count"),
        _log1p_length("labs.lab_name").alias("lab_count"),
        _log1p_length("accreditations").alias("accreditation_count"),
    ).filter(views.has_accreditation_key() & (expiry >= min_expiry))
    split = F.coalesce(
        *(
            F.when(expiry.between(*date_range), name)
            for name, date_range in splits.items()
        )
    )
    never_renewed = expiry == F.max(expiry).over(
        Window.partitionBy(*_ACCREDITATION_KEY)
    )
    return (
        first_per_key(accreditations, _TERM_KEY, views.RECENCY_COLUMNS)
        .withColumns(
            {
                "split": split,
                "lapsed": F.when(split != UPCOMING, never_renewed),
                "already_expired": expiry < F.col("snapshot_date"),
                "tokens": prefix_tokens("body", F.array("accreditation_body")),
            }
        )
        .filter(F.col("split").isNotNull())
        .drop(*views.RECENCY_COLUMNS)
    )


def _is_placeholder() -> Column:
    """Check whether the employee count is a sentinel such as 9999, overflows an int, or is null."""
    count = F.col("employee_count")
    return count.cast("string").rlike("^9{4,}$") | count.try_cast("int").isNull()


def _log1p_length(array_column: str) -> Column:
    return F.log1p(length_or_zero(array_column))

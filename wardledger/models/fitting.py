"""Fit models that can be serialized and sent to executors."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from wardledger.session import new_scratch_path


def fit_and_reload(estimator: Estimator, train_df: DataFrame) -> Model:
    """Fit a model, save it to the shared scratch directory, and return the reloaded copy.

    A classifier returned by `fit` references the session in its training summary. Once any job has
    used an `Observation`, Spark can't serialize that session, so scoring with the model fails.
    """
    model = estimator.fit(train_df)
    model_path = new_scratch_path(train_df.sparkSession, "model")
    model.write().session(train_df.sparkSession).save(model_path)
    return model.read().session(train_df.sparkSession).load(model_path)

"""Logistic regression risk model, persisted to a folder so that scoring needs no retraining."""

import uuid
from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from funnelworks.operators.frames import df_from_values
from funnelworks.sources.files import CommitLog

REGULARIZATION = 0.01


class RiskModel:
    """A versioned model stored under ``folder``. Scoring uses the latest committed version."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._log = CommitLog(spark, folder)

    @property
    def version(self) -> int:
        """The latest version number, equal to the number of completed training runs."""
        return self._log.last_version()

    def train(self, dataset: DataFrame, features: Iterable[str]) -> None:
        """Fit and save a new version using the rows with a non-null ``outcome``.

        One all-zero example per class is added as a prior, so the model can be fitted no matter how
        small the dataset is.
        """
        features = list(features)
        version = self.version + 1
        name = f"model-{uuid.uuid4().hex}"
        prior = df_from_values(dataset.sparkSession, "outcome", [False, True])
        examples = (
            dataset.where("outcome IS NOT NULL")
            .select("outcome", *features)
            .union(prior.withColumns(dict.fromkeys(features, lit(0.0))))
            .select(
                col("outcome").cast("double").alias("label"), _feature_vector(features)
            )
        )
        model = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(examples)
        model.save(f"{self._folder}/{name}")
        self._log.commit(version, name=name, features=features)

    def score(self, dataset: DataFrame) -> DataFrame:
        """Add a ``risk`` column with the predicted probability that the outcome is true."""
        latest_commit = self._log.newest()
        if latest_commit is None:
            raise FileNotFoundError(f"no model has been trained in {self._folder}")
        model = LogisticRegressionModel.load(f"{self._folder}/{latest_commit['name']}")
        scored = model.transform(
            dataset.select("*", _feature_vector(latest_commit["features"]))
        )
        return scored.select(
            *dataset.columns, vector_to_array("probability")[1].alias("risk")
        )


def _feature_vector(features: list[str]) -> Column:
    return array_to_vector(array(*features)).alias("features")

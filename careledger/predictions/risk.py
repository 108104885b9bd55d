"""Training, persistence and scoring of binary classification models."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.runtime.scratch import materialize
from careledger.sources.warehouse import Snapshot, Transaction

NUM_HASH_FEATURES = 2**14

# The L2 penalty does not weaken as the training set grows, so the solver needs a few dozen iterations at any size.
RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression on hashed features.

    Numeric columns are used as is; string and boolean columns are treated as categorical. Feature hashing
    needs no vocabulary, so the model size is fixed and null or unseen values contribute no signal.
    """

    name: str
    outcome: str
    features: tuple[str, ...]

    def fit(
        self, examples: DataFrame, txn: Transaction, weight: Column | int = 1
    ) -> None:
        """Train on the labelled examples and register the result as the warehouse's current model.

        Identical examples are first aggregated into weighted rows, so each solver iteration reads far fewer rows.
        """
        label = F.col(self.outcome).cast("double").alias("label")
        grouped = examples.filter(F.isnotnull(self.outcome)).groupBy(
            label, *self.features
        )
        weighted_examples = grouped.agg(F.sum(F.lit(weight)).alias("count"))
        # Add one featureless example per class so the fit is defined for empty or single-class training data.
        classes = examples.sparkSession.range(2, numPartitions=1)
        pseudo_examples = classes.select(
            F.col("id").cast("double").alias("label"), F.lit(1).alias("count")
        )
        training = materialize(
            weighted_examples.unionByName(pseudo_examples, allowMissingColumns=True),
            "examples",
        )
        stages = [
            FeatureHasher(
                inputCols=list(self.features),
                outputCol="features",
                numFeatures=NUM_HASH_FEATURES,
            ),
            LogisticRegression(weightCol="count", regParam=RIDGE_PENALTY, tol=1e-5),
        ]
        model_path = f"_models/{self.name}/{uuid4().hex}"
        Pipeline(stages=stages).fit(training).save(f"{txn.root.path}/{model_path}")
        txn.bookmarks[self.name] = model_path

    def score(self, df: DataFrame, snapshot: Snapshot, output_col: str) -> DataFrame:
        """Load the saved model and add the positive-class probability as ``output_col``."""
        model = PipelineModel.load(
            f"{snapshot.root.path}/{snapshot.bookmarks[self.name]}"
        )
        return model.transform(df).select(
            *df.columns, vector_to_array("probability")[1].alias(output_col)
        )

"""An event classifier trained on analyst verdicts, as an alternative to rule-based scoring."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logkiln.functions.numbers import sum_or_zero
from logkiln.operators.metrics import profile_metrics
from logkiln.schemas import METRICS
from logkiln.scratch import materialize
from logkiln.vocabulary import CATEGORIES, NORMAL

_NUM_HASH_BUCKETS = 2**12
_REGULARIZATION = 5.0
_MAX_ITERATIONS = 25
_SCORE_STEPS = 10_000

# A metric value gets one token for each of these training-set quantiles that it exceeds.
_METRIC_LEVELS = [0.5, 0.75, 0.85, 0.9, 0.93, 0.96, 0.98]

# Feature extraction is written in SQL so that it is persisted with the model.
_TOKENS_SQL = r"""
SELECT *, concat(
    array_compact(array(
        'severity=' || upper(trim(severity)),
        'level=' || severity,
        'type=' || event_type,
        'service=' || service_name
        {metric_tokens}
    )),
    regexp_extract_all(lower(coalesce(message, '')), r'(?<![\p{{L}}\d])\p{{L}}++(?!\d)', 0)
) AS _tokens
FROM __THIS__
"""


@dataclass(frozen=True)
class EventClassifier:
    """Logistic regression over an event's categorical fields, message words and metric quantiles.

    Calling it on a batch or streaming DataFrame sets `ai_score`, the probability that the event is
    abnormal, and `ai_category`, the predicted verdict. Missing and unseen values add no signal.
    """

    model: PipelineModel

    @classmethod
    def train(cls, examples: DataFrame) -> "EventClassifier":
        """Fit on events labeled with a `verdict`. The input is scanned twice."""
        count, thresholds = profile_metrics(examples, _METRIC_LEVELS)
        metric_tokens = "".join(
            f", if(nanvl({metric}, NULL) > {threshold!r}D, '{metric}>{level}', NULL)"
            for metric in METRICS
            for level, threshold in enumerate(thresholds[metric])
        )
        feature_stages = [
            SQLTransformer(statement=_TOKENS_SQL.format(metric_tokens=metric_tokens)),
            HashingTF(
                inputCol="_tokens",
                outputCol="_features",
                numFeatures=_NUM_HASH_BUCKETS,
                binary=True,
            ),
        ]

        # One featureless example per class keeps all probabilities nonzero, even with little data.
        prior_df = examples.sparkSession.range(1, numPartitions=1).select(
            F.explode(F.lit(list(CATEGORIES))).alias("verdict")
        )
        label = F.array_position(F.lit(list(CATEGORIES)), F.col("verdict")) - 1
        train_df = materialize(
            PipelineModel(feature_stages)
            .transform(examples.unionByName(prior_df, allowMissingColumns=True))
            .select("_features", F.when(label < 0, 1).otherwise(label).alias("_label"))
        )
        regression = LogisticRegression(
            featuresCol="_features",
            labelCol="_label",
            probabilityCol="_chances",
            rawPredictionCol="",
            predictionCol="",
            family="multinomial",
            standardization=False,
            regParam=_REGULARIZATION / (count + len(CATEGORIES)),
            maxIter=_MAX_ITERATIONS,
            tol=1e-4,
        )
        return cls(PipelineModel([*feature_stages, regression.fit(train_df)]))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EventClassifier":
        """Load a saved model."""
        return cls(PipelineModel.read().session(spark).load(path))

    def save(self, path: str) -> None:
        """Save the model and its feature stages. The path must not already exist."""
        self.model.save(path)

    def __call__(self, events: DataFrame) -> DataFrame:
        probabilities = F.col("_chances")
        predicted_idx = F.array_position(
            probabilities, F.array_max(probabilities)
        ).cast("int")
        return (
            self.model.transform(events)
            .withColumn("_chances", vector_to_array(probabilities))
            .withColumn("ai_score", 1 - probabilities[CATEGORIES.index(NORMAL)])
            .withColumn(
                "ai_category", F.element_at(F.lit(list(CATEGORIES)), predicted_idx)
            )
            .drop("_tokens", "_features", "_chances")
        )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics evaluating `ai_score` and `ai_category` against `verdict`.

    `auc` is the area under the ROC curve, with scores rounded to four decimals to keep the
    unpartitioned window small. `baseline_accuracy` is the accuracy of always predicting NORMAL.
    """
    normal = F.col("normal")
    abnormal = F.col("abnormal")
    total = F.sum(normal + abnormal)
    pair_count = F.sum(normal).cast("double") * F.sum(abnormal)
    negatives_below = F.sum(normal).over(Window.orderBy("step")) - normal / 2
    return (
        predictions.groupBy(F.round(F.col("ai_score") * _SCORE_STEPS).alias("step"))
        .agg(
            F.count_if(F.col("verdict") == NORMAL).alias("normal"),
            F.count_if(F.col("verdict") != NORMAL).alias("abnormal"),
            F.count_if(F.col("verdict") == F.col("ai_category")).alias("right"),
        )
        .withColumn("wins", abnormal * negatives_below)
        .agg(
            sum_or_zero(normal + abnormal).alias("event_count"),
            F.try_divide(F.sum("wins"), pair_count).alias("auc"),
            (F.sum("right") / total).alias("accuracy"),
            (F.sum(normal) / total).alias("baseline_accuracy"),
        )
    )

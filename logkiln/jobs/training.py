"""Training of the event classifier and evaluation on held-out labels."""

from datetime import datetime

from pyspark.sql import DataFrame

from logkiln.functions.times import in_period
from logkiln.models.classifier import EventClassifier, evaluate_predictions
from logkiln.scratch import materialize


def train_and_test(
    labelled: DataFrame, train_cutoff: datetime, output_dir: str
) -> DataFrame:
    """Train on the rows labelled before `train_cutoff` and return predictions for the rest.

    A time-based split mirrors production, where the model scores data that arrives after training.
    Writes the model to `<output_dir>/model` and a JSON evaluation report to `<output_dir>/quality`.
    """
    labelled = materialize(labelled)
    is_training_row = in_period("labelled_at", None, train_cutoff)
    classifier = EventClassifier.train(labelled.filter(is_training_row))
    classifier.save(f"{output_dir}/model")
    predictions = classifier(labelled.filter(~is_training_row))
    evaluate_predictions(predictions).write.json(f"{output_dir}/quality")
    return predictions.select("event_id", "verdict", "ai_score", "ai_category")

"""End-to-end jobs that extract features from raw photos for training and classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.functions.names import is_valid_label, photo_path
from pelage.operators.embedding import layer_widths
from pelage.operators.models import class_weights
from pelage.operators.multiclass import highest_score_rule
from pelage.operators.networks import Network
from pelage.operators.search import DEFAULT_GRID, SINGLE_FIT, Grid, train_candidates
from pelage.operators.splits import TRAIN, split_randomly
from pelage.operators.tasks import AGAINST_REST, list_tasks, trainable
from pelage.plans.dataset import Dataset
from pelage.plans.extraction import extract_to_table
from pelage.plans.prediction import add_species
from pelage.plans.selection import search_and_report
from pelage.plans.training import save_models
from pelage.runtime import new_shared_path
from pelage.sources.stored import write_table


def train_classifiers_from_photos(
    photos: DataFrame, network: Network, output: str, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Extract the feature table from photos, run a grid search for every task and write the report."""
    (dimension,) = layer_widths(network)
    items = extract_to_table(photos, network, output).where(
        is_valid_label(F.col("label"))
    )
    return search_and_report(split_randomly(items), output, dimension, grid)


def classify_unlabeled_photos(
    photos: DataFrame, network: Network, breeds: DataFrame, output: str
) -> DataFrame:
    """Train on all photos labelled by filename, then predict the class and species of unlabelled ones.

    Writes the tables ``features``, ``undecodable``, ``models`` and ``predictions``. With fewer than
    two classes in the training data, the predictions are null.
    """
    (dimension,) = layer_widths(network)
    features = extract_to_table(photos, network, output)
    train_items = features.where(is_valid_label(F.col("label"))).withColumn(
        "split", F.lit(TRAIN)
    )
    tasks = trainable(list_tasks(train_items, [AGAINST_REST]))
    models = train_candidates(train_items, tasks, dimension, SINGLE_FIT)
    save_models(models, output)
    top_prediction = highest_score_rule(class_weights(models), dimension)("features")
    scored_items = features.where("label = ''").withColumn("best", top_prediction)
    predictions = scored_items.select(
        photo_path("item_id").alias("path"), "best.predicted_class", "best.score"
    )
    return write_table(add_species(predictions, breeds), f"{output}/predictions")


def images_to_classifiers(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train on the raw photo files and return the best classifier for each task."""
    dataset = Dataset(spark, tables)
    output = output or new_shared_path(spark, "search")
    return train_classifiers_from_photos(dataset.photos(), dataset.network(), output)


def classify_images(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Predict the breed and species of every photo without a label in its filename."""
    dataset = Dataset(spark, tables)
    output = output or new_shared_path(spark, "identification")
    return classify_unlabeled_photos(
        dataset.photos(), dataset.network(), dataset.table("breeds"), output
    )

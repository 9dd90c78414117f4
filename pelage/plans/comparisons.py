"""Compare alternative classifiers, feature representations and class weightings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.operators import learners, search, svm
from pelage.operators.embedding import embed, labelled_images, layer_widths
from pelage.operators.logistic import fit_logistic
from pelage.operators.metrics import overall_metrics
from pelage.operators.models import class_weights, filter_one_vs_one
from pelage.operators.multiclass import (
    DecisionRule,
    classify,
    highest_score_rule,
    majority_vote_rule,
)
from pelage.operators.scoring import evaluate
from pelage.operators.search import SINGLE_FIT
from pelage.operators.splits import TEST, TRAIN, filter_by_split, split_randomly
from pelage.operators.tasks import (
    AGAINST_REST,
    PAIR,
    list_tasks,
    filter_runnable_tasks,
    trainable,
)
from pelage.operators.transforms import PcaProjection, Standardizer
from pelage.plans.dataset import DIMENSION, Dataset
from pelage.runtime import cached, new_shared_path, create_local_dataframe, materialize
from pelage.sources.stored import write_table

_METHOD_RESULT_SCHEMA = (
    "method string, n_train bigint, n_test bigint, accuracy double, weighted_f1 double"
)


def naive_bayes_classes(
    spark: SparkSession, tables: str, dimension: int = DIMENSION
) -> DataFrame:
    """Predict the class of each test item with multinomial naive Bayes."""
    items = Dataset(spark, tables, dimension).split_items()
    predictions = classify(
        filter_by_split(items, TEST),
        _fit_naive_bayes(filter_by_split(items, TRAIN), dimension),
    )
    return predictions.select("item_id", "label", "predicted_class", "score")


def logistic_classes(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    output: str | None = None,
) -> DataFrame:
    """Fit and save a multinomial logistic regression model, then classify each test item."""
    items = Dataset(spark, tables, dimension).split_items()
    output = output or new_shared_path(spark, "logistic")
    model = write_table(
        fit_logistic(filter_by_split(items, TRAIN), dimension), f"{output}/model"
    )
    predictions = classify(
        filter_by_split(items, TEST), highest_score_rule(model, dimension)
    )
    return predictions.select("item_id", "label", "predicted_class", "probability")


def compare_classifiers(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    output: str | None = None,
) -> DataFrame:
    """Compare five breed classifiers on the same split and save their test predictions."""
    output = output or new_shared_path(spark, "comparison")
    with cached(Dataset(spark, tables, dimension).split_items()) as items:
        tasks = filter_runnable_tasks(list_tasks(items, [AGAINST_REST]))
        majority_task = tasks.sort(F.desc("n_train1"), "class1").first()
        if majority_task is None:
            return create_local_dataframe(spark, [], _METHOD_RESULT_SCHEMA)
        train_items = filter_by_split(items, TRAIN)
        svm_weights = class_weights(
            search.train_candidates(items, tasks, dimension, SINGLE_FIT)
        )
        rules = {
            "svm": highest_score_rule(svm_weights, dimension),
            "naive_bayes": _fit_naive_bayes(train_items, dimension),
            "logistic": highest_score_rule(
                fit_logistic(train_items, dimension), dimension
            ),
        }
        wide_predictions = learners.predict_with_forest(
            train_items, filter_by_split(items, TEST), majority_task.n_train
        ).select(
            "item_id",
            "label",
            F.lit(majority_task.class1).alias("majority"),
            *(
                rule("features").predicted_class.alias(name)
                for name, rule in rules.items()
            ),
            F.col("predicted_class").alias("random_forest"),
        )
        long_predictions = wide_predictions.unpivot(
            ["item_id", "label"], None, "method", "predicted_class"
        )
        predictions = write_table(long_predictions, f"{output}/predictions")
    return overall_metrics(predictions, ["method"]).selectExpr(
        "method",
        f"{majority_task.n_train}L AS n_train",
        "n_items AS n_test",
        "accuracy",
        "weighted_f1",
    )


def compare_multiclass_rules(
    spark: SparkSession, tables: str, dimension: int = DIMENSION
) -> DataFrame:
    """Compare the per-class test accuracy of one-vs-one voting and one-vs-rest scoring."""
    items = Dataset(spark, tables, dimension).split_items()
    models = search.train_candidates(
        items, trainable(list_tasks(items)), dimension, SINGLE_FIT
    )
    vote_prediction = majority_vote_rule(filter_one_vs_one(models), dimension)(
        "features"
    ).alias("vote")
    score_prediction = highest_score_rule(class_weights(models), dimension)(
        "features"
    ).alias("score")
    return (
        filter_by_split(items, TEST)
        .select("label", vote_prediction, score_prediction)
        .where("vote IS NOT NULL")
        .groupBy("label")
        .agg(
            F.expr("count(*) AS n_test"),
            F.expr(
                "count_if(vote.predicted_class = label) / count(*) AS vote_accuracy"
            ),
            F.expr(
                "count_if(score.predicted_class = label) / count(*) AS score_accuracy"
            ),
        )
    )


def standardized_classifiers(
    spark: SparkSession, tables: str, dimension: int = DIMENSION
) -> DataFrame:
    """Compare one-vs-rest models on standardized features (with a bias term) and on raw features."""
    items = Dataset(spark, tables, dimension).split_items()
    tasks = list_tasks(items, [AGAINST_REST])
    scaler = Standardizer.fit(filter_by_split(items, TRAIN), dimension)
    scaled_results = search.train_and_rank_candidates(
        scaler.apply(items), tasks, scaler.dimension
    ).where("is_best")
    baseline_results = search.train_and_rank_candidates(items, tasks, dimension).where(
        "is_best"
    )
    return scaled_results.select("class1", "num_iter", "errors", "accuracy").join(
        baseline_results.selectExpr("class1", "accuracy AS plain_accuracy"), "class1"
    )


def reduced_classifiers(
    spark: SparkSession, tables: str, dimension: int = DIMENSION, components: int = 32
) -> DataFrame:
    """Train and evaluate one-vs-one classifiers on the top principal components of the features."""
    items = Dataset(spark, tables, dimension).split_items()
    projection = PcaProjection.fit(filter_by_split(items, TRAIN), dimension, components)
    projected_items = projection.apply(items)
    tasks = list_tasks(items, [PAIR])
    explained_variance = (
        F.lit(projection.kept_variance).cast("double").alias("kept_variance")
    )
    results = search.train_and_rank_candidates(
        projected_items, tasks, projection.dimension, SINGLE_FIT
    )
    return results.select(
        "task_key", "n_test", "errors", "accuracy", explained_variance
    )


def balanced_one_vs_all(
    spark: SparkSession, tables: str, dimension: int = DIMENSION
) -> DataFrame:
    """Compare one-vs-rest models trained with and without balanced class weights."""
    items = Dataset(spark, tables, dimension).split_items()
    fits = search.list_fits(
        filter_runnable_tasks(list_tasks(items, [AGAINST_REST]))
    ).selectExpr(
        "*",
        """stack(2, 'plain', 1D, 1D, 'balanced', n_train / (2 * n_label0), n_train / (2 * n_label1))
           AS (weighting, cost0, cost1)""",
    )
    models = svm.train(
        filter_by_split(items, TRAIN),
        fits,
        svm.Schedule(SINGLE_FIT.num_iters),
        dimension,
    )
    confusion_counts = evaluate(
        filter_by_split(items, TEST), models, dimension
    ).selectExpr(
        "*",
        "IF(label1 = class1, n_items1, n_items - n_items1) AS positives",
        "IF(label1 = class1, errors1, errors - errors1) AS false_negatives",
        "n_items - positives AS negatives",
        "errors - false_negatives AS false_positives",
    )
    return confusion_counts.selectExpr(
        "class1",
        "weighting",
        "positives - false_negatives AS true_positives",
        "false_negatives",
        "false_positives",
        "negatives - false_positives AS true_negatives",
        """(try_divide(true_positives, positives) + try_divide(true_negatives, negatives)) / 2
           AS balanced_accuracy""",
    )


def compare_feature_layers(
    spark: SparkSession, tables: str, layers: Sequence[str] = ("pool2", "fc1", "fc2")
) -> DataFrame:
    """Return the mean accuracy of the one-vs-one classifiers for each of the given network layers.

    Inference runs once. Zero-padding a vector does not affect the models, so all layers are padded to
    the same width and trained in a single run, each under its own ``draw`` index.
    """
    dataset = Dataset(spark, tables)
    network = dataset.network(layers)
    widths = layer_widths(network)
    padding_expr = f"concat(features, array_repeat(0D, {max(widths)} - size(features))) AS features"
    layer_splits = F.array(
        *(F.when(F.col("layer_name") == name, F.col("split")) for name in layers)
    )
    embeddings = embed(
        split_randomly(labelled_images(dataset.table("decoded_images"))), network
    )
    items = materialize(
        embeddings.select("label", F.expr(padding_expr), layer_splits.alias("splits"))
    )
    results = search.train_and_rank_candidates(
        items, list_tasks(items, [PAIR]), max(widths), SINGLE_FIT
    )
    layer_metadata = create_local_dataframe(
        spark,
        zip(range(len(layers)), layers, widths),
        "draw int, layer_name string, dimension int",
    )
    layer_metrics = results.groupBy("draw").agg(
        F.count("*").alias("n_tasks"), F.avg("accuracy").alias("mean_accuracy")
    )
    return (
        layer_metadata.join(layer_metrics, "draw", "left")
        .fillna(0, ["n_tasks"])
        .drop("draw")
    )


def _fit_naive_bayes(train_items: DataFrame, dimension: int) -> DecisionRule:
    model = learners.fit_naive_bayes(train_items)
    return highest_score_rule(model, dimension, prepare=learners.clip_negatives)

"""Command-line interface for the main jobs: ``python -m pelage <command> --help``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

import pelage
from pelage import schemas
from pelage.operators.embedding import layer_widths
from pelage.operators.networks import FEATURE_LAYER, Network, OnnxNetwork, TableNetwork
from pelage.operators.search import DEFAULT_GRID, Grid
from pelage.plans import extraction, ingest, photos, prediction, selection
from pelage.plans.dataset import WIDE_DIMENSION
from pelage.sources.inputs import (
    FOLDER,
    LOG,
    read_feature_files,
    read_parquet,
    read_photos,
)

# These batch sizes are row counts. Spark's defaults use hundreds of MB per task at 4,096 values per row.
_BATCH_SIZE_CONFIG_KEYS = (
    "spark.sql.parquet.columnarReaderBatchSize",
    "spark.sql.inMemoryColumnarStorage.batchSize",
)
_ROWS_PER_BATCH = 256


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"pelage {options.command}").getOrCreate()
    for key in _BATCH_SIZE_CONFIG_KEYS:
        spark.conf.set(key, spark.conf.get(key, str(_ROWS_PER_BATCH)))
    options.run(spark, options).show(truncate=False)


def _extract(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write a JSON feature file for every photo, and the same vectors as a table."""
    photo_files = read_photos(spark, options.photos, options.source_kind)
    network = _build_network(spark, options)
    if options.resume_from is None:
        features = extraction.extract_to_files(photo_files, network, options.output)
        return features.groupBy("label").count().sort("label")
    existing, (dimension,) = read_feature_files(
        spark, options.resume_from, options.resume_kind
    ), layer_widths(network)
    actions = extraction.extract_missing(
        photo_files, existing, network, options.output, dimension
    )
    return actions.groupBy("action").count().sort("action")


def _search(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Find the best classifier for each task from feature files, and write the report."""
    files = read_feature_files(spark, options.features, options.source_kind)
    results = selection.train_classifiers_from_files(
        files,
        options.output,
        options.dimension,
        _build_param_grid(options),
        options.strict,
    )
    return results.sort("task_key")


def _learn(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Extract features from photos and search for the best classifiers in one run."""
    photo_files = read_photos(spark, options.photos, options.source_kind)
    network = _build_network(spark, options)
    results = photos.train_classifiers_from_photos(
        photo_files, network, options.output, _build_param_grid(options)
    )
    return results.sort("task_key")


def _predict(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Predict the class of each feature file using models saved by an earlier search."""
    files = read_feature_files(spark, options.features, options.source_kind)
    vectors, _ = ingest.load_feature_files(
        files, options.output, options.dimension, options.strict
    )
    saved_models = read_parquet(spark, options.models, schemas.SAVED_MODELS)
    return prediction.predict_and_save_classes(
        vectors, saved_models, options.output, options.dimension
    )


def _identify(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train on photos with a breed in their file name, and predict breed and species for the rest."""
    photo_files = read_photos(spark, options.photos, options.source_kind)
    network = _build_network(spark, options)
    breeds = read_parquet(spark, options.breeds, schemas.BREEDS)
    return photos.classify_unlabeled_photos(
        photo_files, network, breeds, options.output
    )


def _build_network(spark: SparkSession, options: argparse.Namespace) -> Network:
    if options.network.endswith(".onnx"):
        return OnnxNetwork(spark, options.network, [options.layer])
    layers = read_parquet(spark, options.network, schemas.NETWORK_LAYERS)
    return TableNetwork(layers, [options.layer])


def _build_param_grid(options: argparse.Namespace) -> Grid:
    return Grid(options.iterations, options.step_sizes, options.reg_params)


def _build_parser() -> argparse.ArgumentParser:
    photo_parser, feature_parser, grid_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    photo_parser.add_argument(
        "photos", help="a folder of .jpg files, or a Parquet log of writes"
    )
    photo_parser.add_argument(
        "--network", required=True, help="an .onnx file, or a table of layers"
    )
    photo_parser.add_argument(
        "--layer", default=FEATURE_LAYER, help="default: %(default)s"
    )
    feature_parser.add_argument(
        "features", help="a folder of .json files, or a Parquet log of writes"
    )
    feature_parser.add_argument(
        "--dimension",
        type=int,
        default=WIDE_DIMENSION,
        help="values per file; default: %(default)s",
    )
    feature_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad file instead of going on without it",
    )
    grid_parser.add_argument(
        "--iterations", type=int, nargs="+", default=DEFAULT_GRID.num_iters
    )
    grid_parser.add_argument(
        "--step-sizes", type=float, nargs="+", default=DEFAULT_GRID.step_sizes
    )
    grid_parser.add_argument(
        "--reg-params", type=float, nargs="+", default=DEFAULT_GRID.reg_params
    )

    parser = argparse.ArgumentParser(prog="pelage", description=pelage.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for all results"
        )
        subparser.add_argument(
            "--source-kind",
            choices=[FOLDER, LOG],
            default=FOLDER,
            help="default: %(default)s",
        )
        subparser.set_defaults(run=handler)
        return subparser

    extract_parser = add_command("extract", _extract, photo_parser)
    extract_parser.add_argument(
        "--resume-from",
        metavar="FEATURES",
        help="keep the good feature files found here",
    )
    extract_parser.add_argument(
        "--resume-kind",
        choices=[FOLDER, LOG],
        default=FOLDER,
        help="default: %(default)s",
    )
    add_command("search", _search, feature_parser, grid_parser)
    add_command("learn", _learn, photo_parser, grid_parser)
    add_command("predict", _predict, feature_parser).add_argument(
        "--models",
        required=True,
        help="a model table, such as <output of search>/models",
    )
    add_command("identify", _identify, photo_parser).add_argument(
        "--breeds", required=True, help="a Parquet table of label and species"
    )
    return parser

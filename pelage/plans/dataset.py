"""Read the directory of Parquet tables used by the built-in queries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pelage import schemas
from pelage.operators.features import filter_labelled_items, filter_valid_vectors
from pelage.operators.models import (
    filter_one_vs_rest,
    get_latest_models,
    filter_valid_models,
)
from pelage.operators.networks import FEATURE_LAYER, TableNetwork
from pelage.operators.splits import split_randomly
from pelage.runtime import new_shared_path
from pelage.sources.inputs import LOG, read_feature_files, read_photos
from pelage.storage import Location, escape_glob_path

# Default vector dimension for feature_vectors, feature_files and saved_models.
DIMENSION = 128
# Vector dimension for wide_feature_files, which holds the output of the VGG16 fc2 layer.
WIDE_DIMENSION = 4096

_SCHEMAS = {
    "image_files": schemas.PHOTO_WRITES,
    "camera_files": schemas.PHOTO_WRITES,
    "feature_files": schemas.FEATURE_WRITES,
    "wide_feature_files": schemas.FEATURE_WRITES,
    "feature_vectors": schemas.FEATURE_VECTORS,
    "decoded_images": schemas.DECODED_IMAGES,
    "network_layers": schemas.NETWORK_LAYERS,
    "network_files": schemas.NETWORK_FILES,
    "saved_models": schemas.SAVED_MODELS,
    "breeds": schemas.BREEDS,
}


@dataclass(frozen=True)
class Dataset:
    """Reader for the ``<folder>/<name>.parquet`` tables and their commonly used views."""

    spark: SparkSession
    folder: str
    dimension: int = DIMENSION

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[name]).parquet(
            escape_glob_path(self.path(name))
        )

    def photos(self, name: str = "image_files") -> DataFrame:
        return read_photos(self.spark, self.path(name), LOG)

    def feature_files(self, name: str = "feature_files") -> DataFrame:
        return read_feature_files(self.spark, self.path(name), LOG)

    def network(self, layers: Sequence[str] = (FEATURE_LAYER,)) -> TableNetwork:
        return TableNetwork(self.table("network_layers"), layers)

    def onnx_file(self) -> str:
        """Write the latest network in ``network_files`` to the shared directory and return its path."""
        latest_network = (
            self.table("network_files").sort("network_id", ascending=False).first()
        )
        if latest_network is None:
            raise FileNotFoundError(f"No network in {self.path('network_files')}")
        onnx_path = (
            Location.of(self.spark, new_shared_path(self.spark, "network"))
            / "network.onnx"
        )
        onnx_path.write([latest_network.content])
        return str(onnx_path)

    def vectors(self) -> DataFrame:
        """Return all valid feature vectors, including unlabelled ones."""
        return filter_valid_vectors(self.table("feature_vectors"), self.dimension)

    def items(self) -> DataFrame:
        return filter_labelled_items(self.table("feature_vectors"), self.dimension)

    def split_items(self) -> DataFrame:
        """Return the labelled items with the default 80/20 train/test split."""
        return split_randomly(self.items())

    def models(self) -> DataFrame:
        return filter_valid_models(self.table("saved_models"), self.dimension)

    def class_models(self) -> DataFrame:
        """Return the latest valid one-vs-rest model for each class."""
        return get_latest_models(filter_one_vs_rest(self.models()))

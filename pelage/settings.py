"""Limits configurable per Spark session. They affect how jobs execute, never their results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

MB = 1 << 20


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Models and network layers up to this size are broadcast; larger ones are streamed from files.
SIDE_TABLE_BYTES = Setting("spark.pelage.sideTableBytes", 128 * MB)

# A lookup table up to this size is broadcast; a larger one is joined on a salted key.
LOOKUP_BYTES = Setting("spark.pelage.lookupBytes", 32 * MB)

# Memory budget for the weights and snapshots of one batch (wave) of fits trained together.
WAVE_BYTES = Setting("spark.pelage.svm.waveBytes", 128 * MB)

# Size limit for the vectors that one Spark task reads in a training pass, at 8 bytes per value.
PASS_TASK_BYTES = Setting("spark.pelage.passTaskBytes", 512 * MB)

# Arrow batch size limit for sending large rows, such as whole files or wide vectors, to a Python worker.
ARROW_BATCH_BYTES = Setting("spark.pelage.arrowBatchBytes", 4 * MB)

# Checkpoint interval, which limits the training time lost when a grid search is interrupted.
SAVE_SECONDS = Setting("spark.pelage.svm.saveSeconds", 60)

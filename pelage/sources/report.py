"""The best-classifier report: a JSON object mapping each task key to its best accuracy and hyperparameters."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.storage import Location, escape_glob_path

# The report's file name, and the (JSON field, data type, source column) of each field in an entry.
REPORT_FILE = "best_classifiers.json"
REPORT_FIELDS = (
    ("Accuracy", "double", "accuracy"),
    ("numIter", "int", "num_iter"),
    ("stepSize", "double", "step_size"),
    ("regParam", "double", "reg_param"),
)


def report_entry() -> Column:
    """Build the report entry struct from the columns of a task's best model."""
    return F.struct(*(F.col(column).alias(field) for field, _, column in REPORT_FIELDS))


def write_report(best_models_df: DataFrame, folder: str) -> None:
    """Write the best models with a non-null accuracy to the report in ``folder``, overwriting any existing one.

    Spark serializes and sorts the entries. The driver streams them to a single file, one partition at a time.
    """
    entry_json = F.to_json(F.create_map("task_key", report_entry()))
    entries_df = (
        best_models_df.where(F.col("accuracy").isNotNull())
        .sort("task_key")
        .select(entry_json)
    )

    def iter_json_chunks() -> Iterator[bytes]:
        yield b"{"
        for index, (entry,) in enumerate(entries_df.toLocalIterator()):
            yield (("," if index else "") + entry[1:-1]).encode()
        yield b"}"

    (Location.of(best_models_df.sparkSession, folder) / REPORT_FILE).write(
        iter_json_chunks()
    )


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the report in ``folder`` as one row per task."""
    entry_schema = ", ".join(
        f"{field}: {data_type}" for field, data_type, _ in REPORT_FIELDS
    )
    text_df = spark.read.text(
        escape_glob_path(f"{folder}/{REPORT_FILE}"), wholetext=True
    )
    report_map = F.from_json(
        "value", f"map<string, struct<{entry_schema}>>", {"mode": "FAILFAST"}
    )
    return text_df.select(F.explode(report_map).alias("task_key", "entry")).select(
        "task_key",
        *(F.col("entry")[field].alias(column) for field, _, column in REPORT_FIELDS),
    )

"""Test that streaming results match batch results for any arrival order and after crash recovery."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from pelage import schemas
from pelage.plans.dataset import Dataset
from pelage.plans.prediction import load_saved_classifier
from pelage.plans.sql.common import parsed_files_cte
from pelage.sources.stored import StoredTable
from pelage.streaming import features, lag, learning, predictions, sql
from pelage.streaming.history import PARTS_PER_DAY, DailyHistory
from pelage.streaming.running import replay_as_stream
from tests.support import invented, plain
from tests.support.compare import assert_matches_sql, assert_rows

INVALID_WRITES_SQL = f"""
WITH {parsed_files_cte("feature_files")}
SELECT DISTINCT write_id, path, status AS reason
FROM parsed WHERE features IS NULL AND ends_with(path, '.json')"""


@pytest.fixture
def crash_and_restart(spark, tmp_path, monkeypatch) -> Callable:
    """Return a runner that crashes a query between writing and committing a micro-batch, then restarts it.

    By default, the crash occurs in the second micro-batch.
    """

    def run(query: Callable, tables: str, table_name: str, version: int = 1):
        def inject_crash(write: Callable) -> Callable:
            def write_and_crash(self, *args):
                write(self, *args)
                if (
                    self._folder.path.endswith(f"/out/{table_name}")
                    and args[-1] == version
                ):
                    raise OSError("crash made up for the test")

            return write_and_crash

        with monkeypatch.context() as patch:
            patch.setattr(StoredTable, "_write", inject_crash(StoredTable._write))
            patch.setattr(DailyHistory, "add", inject_crash(DailyHistory.add))
            with pytest.raises(StreamingQueryException, match="crash made up"):
                query(spark, tables, output=f"{tmp_path}/out")
        return query(spark, tables, output=f"{tmp_path}/out")

    return run


@pytest.fixture(scope="module")
def newest_first(tmp_path_factory) -> str:
    """Write the edge-case tables with each log split into three files so the oldest writes arrive last."""
    data_dir = tmp_path_factory.mktemp("newest-first")
    tables = dict(invented.awkward())
    for name in ("feature_files", "image_files"):
        rows = sorted(tables.pop(name), key=lambda row: row[2], reverse=True)
        for file_index, row_indices in enumerate(
            np.array_split(np.arange(len(rows)), 3)
        ):
            duplicates = rows[:5] if file_index == 2 else []
            file_path = data_dir / f"{name}.parquet" / f"{file_index}.parquet"
            invented.write_rows(
                name, [rows[index] for index in row_indices] + duplicates, file_path
            )
    return invented.write(tables, data_dir)


def test_feature_file_stream_recovers_from_crash(
    spark, awkward, newest_first, crash_and_restart, tmp_path
):
    result = crash_and_restart(
        features.stream_feature_files, newest_first, "quarantine"
    )
    assert_matches_sql(result, sql.STREAM_FEATURE_FILES, awkward)
    assert_matches_sql(
        features.quarantine_table(spark, f"{tmp_path}/out").read(),
        INVALID_WRITES_SQL,
        awkward,
    )


def test_running_stream_ingests_new_files(spark, tmp_path):
    hour = timedelta(hours=1)
    input_dir = tmp_path / "inbox"
    output_dir = f"{tmp_path}/out"
    events = [(0, "[1]", [1.0]), (-1, "[2]", [1.0]), (2, "[3]", [3.0]), (3, "[", None)]
    input_dir.mkdir()
    stream_df = spark.readStream.schema(schemas.FEATURE_WRITES).parquet(str(input_dir))
    query = features.start_feature_file_stream(
        stream_df, output_dir, dimension=1, every="100 milliseconds"
    )
    try:
        for batch_id, (offset_hours, content, expected) in enumerate(events):
            row = (
                batch_id,
                "owl_1.jpg.json",
                invented.START_TIME + offset_hours * hour,
                content,
            )
            invented.write_rows("feature_files", [row], tmp_path / "draft")
            (tmp_path / "draft").rename(input_dir / f"{batch_id}.parquet")
            while features.file_vectors_table(spark, output_dir).version() != batch_id:
                query.processAllAvailable()
            assert_rows(
                features.file_vectors_table(spark, output_dir)
                .read()
                .select("features"),
                [(expected,)],
            )
    finally:
        query.stop()


def test_prediction_stream_recovers_from_crash(
    awkward, newest_first, crash_and_restart
):
    result = crash_and_restart(
        predictions.stream_predict_class, newest_first, "predictions"
    )
    assert_matches_sql(result, sql.STREAM_PREDICT_CLASS, awkward)


def test_daily_accuracy_stream_recovers_from_crash(awkward, crash_and_restart):
    result = crash_and_restart(
        predictions.stream_daily_accuracy, awkward, "daily_accuracy"
    )
    assert_matches_sql(result, sql.STREAM_DAILY_ACCURACY, awkward)


def test_extraction_lag_stream_recovers_from_crash(
    awkward, newest_first, crash_and_restart
):
    result = crash_and_restart(lag.stream_extraction_lag, newest_first, "events")
    assert_matches_sql(result, sql.STREAM_EXTRACTION_LAG, awkward)


def test_extraction_lag_window_bounds_are_inclusive(spark, tmp_path):
    microsecond = timedelta(microseconds=1)
    day = timedelta(days=1)
    delays = [
        -microsecond,
        0 * microsecond,
        1_999_999 * microsecond,
        day,
        day + microsecond,
    ]
    tables = {
        "image_files": [
            (n, f"{n}.jpg", invented.START_TIME, None) for n in range(len(delays))
        ],
        "feature_files": [
            (n, f"{n}.jpg.json", invented.START_TIME + delay, None)
            for n, delay in enumerate(delays)
        ],
    }
    result = lag.stream_extraction_lag(spark, invented.write(tables, tmp_path))
    assert_rows(
        result.select("write_id", "lag_seconds"), enumerate([None, 0, 1, 86_400, None])
    )


@pytest.fixture(scope="module")
def thirty_batches(tmp_path_factory) -> str:
    """Write 30 files per log, each with an event for a new day plus a late event and a duplicate from day one."""
    data_dir = tmp_path_factory.mktemp("thirty")
    content = str([1.0] * 128)
    for n in range(30):
        offsets = {
            0: timedelta(0),
            2 * n + 1: timedelta(minutes=n),
            2 * n + 2: timedelta(days=n, hours=23),
        }
        image_rows = [
            (key, f"owl_{key}.jpg", invented.START_TIME + offset, None)
            for key, offset in offsets.items()
        ]
        feature_rows = [
            (key, f"{path}.json", time + timedelta(hours=2), content)
            for key, path, time, _ in image_rows
        ]
        for name, rows in {
            "image_files": image_rows,
            "feature_files": feature_rows,
        }.items():
            invented.write_rows(
                name, rows, data_dir / f"{name}.parquet" / f"{n:02}.parquet"
            )
    return str(data_dir)


# In addition to the first day, the lag join reads the second day (2 files)
# and the three days around the new event (2, 2 and 1 files).
@pytest.mark.parametrize(("job", "other_files"), [("predictions", 0), ("lag", 7)])
def test_files_read_per_batch_stay_bounded_as_history_grows(
    spark, awkward, thirty_batches, tmp_path, monkeypatch, job, other_files
):
    def read_and_count_files(self, days=None, read=DailyHistory.read):
        df = read(self, days)
        if days is not None:
            file_counts.append(len(df.inputFiles()))
        return df

    file_counts = []
    output_dir = str(tmp_path)
    dataset = Dataset(spark, awkward)
    monkeypatch.setattr(DailyHistory, "read", read_and_count_files)
    streams = [
        replay_as_stream(Dataset(spark, thirty_batches), name, output_dir, 30)
        for name in ("image_files", "feature_files")
    ]
    if job == "lag":
        lag.start_lag_stream(*streams, output_dir).awaitTermination()
        result = (
            lag.matches_table(spark, output_dir)
            .read()
            .where("extracted_at IS NOT NULL")
        )
    else:
        classifier = load_saved_classifier(dataset.table("saved_models"), 128)
        predictions.start_prediction_stream(
            streams[1], classifier, dataset.table("breeds"), output_dir, 128
        ).awaitTermination()
        result = predictions.predictions_table(spark, output_dir).read()
    assert sorted(row.write_id for row in result.collect()) == list(range(61))
    assert (
        len(file_counts) >= 30 and 0 < max(file_counts) <= PARTS_PER_DAY + other_files
    )


def assert_training_results(spark, tables: str, result, output_dir: str) -> None:
    items = plain.load_table_dataset(tables)
    expected = []
    saved_models = {
        model["model_id"]: model for model in plain.get_valid_models(tables)
    }
    updated_models = learning.online_models_table(spark, output_dir).read().collect()
    assert sorted(model.class1 for model in updated_models) == sorted(
        plain.get_saved_class_weights(tables)
    )
    for model in updated_models:
        task = plain.Task(
            items, model.class1, "All", items.buckets < 80, items.buckets >= 80
        )
        example_counts = (
            task.n_train,
            (task.train & task.is_class1).sum(),
            task.n_test,
        )
        weight_versions = (saved_models[model.model_id]["weights"], model.weights)
        errors = (
            task.errors(np.array(weights), model.label1) for weights in weight_versions
        )
        expected.append((model.class1, *example_counts, *errors))
    assert_rows(result, expected)
    if updated_models and (items.buckets < 80).sum() >= 500:
        assert sum(row[-1] for row in expected) < sum(row[-2] for row in expected)


def test_online_training_processes_each_example_exactly_once(spark, tables, tmp_path):
    result = learning.stream_update_models(spark, tables, output=str(tmp_path))
    assert_training_results(spark, tables, result, str(tmp_path))


def test_online_training_recovers_from_crash(
    spark, awkward, crash_and_restart, tmp_path
):
    result = crash_and_restart(
        learning.stream_update_models, awkward, "models", version=2
    )
    assert_training_results(spark, awkward, result, f"{tmp_path}/out")

"""Test that the SVM trainer matches MLlib regardless of how the work is partitioned."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.mllib.classification import SVMWithSGD
from pyspark.mllib.regression import LabeledPoint

from pelage.arrays import from_matrix
from pelage.operators import blocks, svm
from pelage.operators.blocks import Block, CachedBlocks, cached_blocks
from pelage.operators.search import Grid, list_fits, train_candidates
from pelage.operators.splits import TRAIN, filter_by_split
from pelage.operators.svm.state import SAMPLE_KEY_SPACE, FitState, compute_hinge_sums
from pelage.operators.tasks import list_tasks, trainable
from pelage.plans import selection
from pelage.plans.continuation import train_with_checkpoints
from pelage.plans.dataset import Dataset
from pelage.settings import PASS_TASK_BYTES, SAVE_SECONDS, SIDE_TABLE_BYTES, WAVE_BYTES
from tests.support import plain
from tests.support.compare import assert_rows, collect_rows

FIT_SCHEMA = "label0 string, label1 string, step_size double, reg_param double"


@pytest.fixture
def passes(monkeypatch) -> list[FitState]:
    """Record the fit state at the start of each training pass over the data."""
    fit_states = []
    run_pass = svm.TrainingSet._run_pass

    def record_pass(self, fits, sample):
        fit_states.append(fits)
        return run_pass(self, fits, sample)

    monkeypatch.setattr(svm.TrainingSet, "_run_pass", record_pass)
    return fit_states


@pytest.fixture
def read_by_passes(monkeypatch) -> list[CachedBlocks]:
    """Record the cached blocks read by each training pass."""
    blocks_read, total = [], CachedBlocks.total
    monkeypatch.setattr(
        CachedBlocks,
        "total",
        lambda self, *args: blocks_read.append(self) or total(self, *args),
    )
    return blocks_read


def get_pass_iterations(passes: list[FitState]) -> list[int]:
    return [fits.iterations_run[0] + 1 for fits in passes]


def explode_weights(models):
    return models.selectExpr(
        "task_key", "num_iter", "iterations_run", "posexplode(weights)"
    )


def compute_expected_weights(
    tasks: list[plain.Task], num_iters: list[int]
) -> list[tuple]:
    return [
        (task.key, num_iter, len(task.path(num_iter)) - 1, position, weight)
        for task in tasks
        if task.trainable
        for num_iter in num_iters
        for position, weight in enumerate(task.weights(num_iter))
    ]


@pytest.mark.parametrize(
    ("step", "tolerance"),
    [(1.0, 0.0), (0.004, 0.001)],
    ids=["300 iterations", "early stop"],
)
def test_multi_partition_training_matches_mllib(
    spark, configure, read_by_passes, step, tolerance
):
    configure(PASS_TASK_BYTES.key, 1000)
    rng = np.random.default_rng(3)
    points = [(n % 2, (rng.normal(size=4) + n % 2).tolist()) for n in range(80)]
    examples = spark.createDataFrame(
        [("ab"[y], x) for y, x in points], ["label", "features"]
    )
    fits = spark.createDataFrame([("a", "b", step, 0.05)], FIT_SCHEMA)
    models = (
        svm.train(examples, fits, svm.Schedule((3, 300), tolerance), dimension=4)
        .sort("num_iter")
        .collect()
    )
    points_rdd = spark.sparkContext.parallelize(
        [LabeledPoint(*point) for point in points], 1
    ).cache()
    for model in models:
        expected = SVMWithSGD.train(
            points_rdd, model.num_iter, step, 0.05, convergenceTol=tolerance
        ).weights
        np.testing.assert_allclose(model.weights, expected, atol=1e-12)
    points_rdd.unpersist()
    assert models[-1].converged == (tolerance > 0) == (models[-1].iterations_run < 300)
    assert [cached.blocks.getNumPartitions() for cached in read_by_passes] == [
        4
    ] * models[-1].iterations_run


def test_training_waves_and_tree_aggregation_do_not_affect_models(
    spark, awkward, configure, passes, monkeypatch
):
    configure(WAVE_BYTES.key, 20 * 2 * 128 * 8)
    configure(SIDE_TABLE_BYTES.key, 0)
    configure(PASS_TASK_BYTES.key, 70_000)
    monkeypatch.setattr(blocks, "_MAX_FAN_IN", 3)
    items = Dataset(spark, awkward).split_items().repartition(30, "label")
    models = train_candidates(items, trainable(list_tasks(items)), 128, Grid([20]))
    assert_rows(
        explode_weights(models),
        compute_expected_weights(plain.build_table_tasks(awkward), [20]),
    )
    assert max(len(fits.weights) for fits in passes) <= 20
    assert sorted(row.model_id for row in models.collect()) == list(range(45))


@pytest.mark.parametrize("splits", [1, 25])
def test_partitions_are_sized_by_bytes_not_input_splits(spark, configure, splits):
    configure(PASS_TASK_BYTES.key, 8 * 2 * 100)
    examples = spark.range(0, 600, 1, splits).selectExpr(
        "string(id % 12) AS label", "array(1D, id) AS features"
    )
    with cached_blocks(examples) as cached:
        assert cached.blocks.getNumPartitions() == 6
        assert cached.total(
            lambda partition, _: np.array([sum(map(len, partition))]), None, 8
        ).tolist() == [600]


def test_class_spanning_input_splits_is_cached_once_in_full_blocks(spark):
    columns = [
        "if(id % 100 = 0, 'rare', 'common') AS label",
        "array_repeat(double(id), 128) AS features",
    ]
    with cached_blocks(spark.range(0, 2500, 1, 25).selectExpr(*columns)) as cached:
        assert len(spark.sparkContext._jsc.getPersistentRDDs()) == 1
        collected_blocks = cached.blocks.collect()
    sizes = sorted((block.label, len(block)) for block in collected_blocks)
    assert sizes == [("common", 495), ("common", 990), ("common", 990), ("rare", 25)]
    vectors = np.vstack([block.dense() for block in collected_blocks])
    assert sorted(vectors.tolist()) == [[row_id] * 128 for row_id in range(2500)]


def test_training_recovers_from_task_failures_and_cache_eviction(
    spark, awkward, monkeypatch
):
    def fail_first_attempt(batches):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failure made up for the test")
        yield from batches

    def unpersist_and_run_pass(self, *args, run_pass=svm.TrainingSet._run_pass):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return run_pass(self, *args)

    monkeypatch.setattr(svm.TrainingSet, "_run_pass", unpersist_and_run_pass)
    items = Dataset(spark, awkward).split_items()
    flaky_df = items.mapInArrow(fail_first_attempt, items.schema)
    models = train_candidates(flaky_df, trainable(list_tasks(items)), 128, Grid([3]))
    assert_rows(
        explode_weights(models),
        compute_expected_weights(plain.build_table_tasks(awkward), [3]),
    )


def test_mini_batches_are_determined_by_seed_and_avoid_full_scans(
    spark, awkward, configure, read_by_passes
):
    items = Dataset(spark, awkward).split_items()
    examples = filter_by_split(items, TRAIN)
    fits = list_fits(trainable(list_tasks(items, ["ova"])))

    def train(df, seed):
        return explode_weights(
            svm.train(df, fits, svm.Schedule((20,), 0, 0.2, seed), 128)
        )

    baseline = collect_rows(train(examples, 1))
    with pytest.raises(AssertionError):
        assert_rows(train(examples, 2), baseline)
    configure(PASS_TASK_BYTES.key, 4_000_000)
    assert_rows(train(examples.repartition(3), 1), baseline)
    assert (
        0.15
        < np.mean([cached.blocks.map(len).sum() for cached in read_by_passes[-3:]])
        / examples.count()
        < 0.3
    )


def test_mini_batches_are_resampled_and_match_batch_fraction(spark):
    schedule = svm.Schedule((2000,), batch_fraction=0.1)
    keys = spark.range(5000).select(schedule.key("id")).toArrow()[0].to_numpy()
    key_ranges = map(schedule.sample, range(1, 2001))
    masks = np.array(
        [
            (keys - key_range.start) % SAMPLE_KEY_SPACE < key_range.length
            for key_range in key_ranges
        ]
    )
    np.testing.assert_allclose(masks.mean(axis=1), 0.1, atol=0.015)
    np.testing.assert_allclose(masks.mean(axis=0), 0.1, atol=0.025)
    np.testing.assert_allclose((masks[:-1] & masks[1:]).mean(), 0.01, atol=0.002)


def test_interrupted_search_resumes_from_last_iteration(
    spark, awkward, tmp_path, configure, passes, monkeypatch
):
    def fail_after_40_iterations(
        self, fits, sample, run_pass=svm.TrainingSet._run_pass
    ):
        if fits.iterations_run[0] == 40:
            raise OSError("failure made up for the test")
        return run_pass(self, fits, sample)

    configure(SAVE_SECONDS.key, 0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(svm.TrainingSet, "_run_pass", fail_after_40_iterations)
        selection.best_classifiers(spark, awkward, output=str(tmp_path))
    result = selection.best_classifiers(spark, awkward, output=str(tmp_path))
    assert_rows(
        result, [task.result() for task in plain.load_file_dataset(awkward).tasks()]
    )
    assert (
        get_pass_iterations(passes) == list(range(1, len(passes) + 1))
        and len(passes) > 40
    )


def test_checkpoint_is_reused_only_for_same_examples(spark, awkward, tmp_path, passes):
    items = Dataset(spark, awkward).split_items()
    tasks = trainable(list_tasks(items))
    for examples, n_passes in [
        (items, 3),
        (items.repartition(3), 3),
        (items.where("bucket != 7"), 6),
    ]:
        train_candidates(examples, tasks, 128, Grid([3]), str(tmp_path))
        assert len(passes) == n_passes


def test_resume_skips_completed_iterations_and_incomplete_checkpoints(
    spark, awkward, tmp_path, passes
):
    items = Dataset(spark, awkward).split_items()
    train_with_checkpoints(items, str(tmp_path), 128, num_iter=17, save_every=10)
    # Simulate a later checkpoint that was only partially written.
    (tmp_path / "00000030-whole-abc").mkdir()
    (tmp_path / "00000030-whole-abc" / "part-0.parquet").write_bytes(b"PAR1")
    passes.clear()
    models = train_with_checkpoints(items, str(tmp_path), 128, num_iter=60)
    assert get_pass_iterations(passes) == list(range(18, 61))
    assert_rows(
        explode_weights(models),
        compute_expected_weights(plain.build_table_tasks(awkward, "ova"), [60]),
    )


def test_invalid_parameters_are_rejected():
    for factory in (
        lambda: svm.Schedule(()),
        lambda: svm.Schedule((0,)),
        lambda: svm.Schedule((5,), batch_fraction=0),
        lambda: Grid([10, 10]),
        lambda: Grid(step_sizes=[]),
    ):
        with pytest.raises(ValueError):
            factory()


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 10_000),
    n_rows=st.integers(6, 900),
    fraction=st.sampled_from([1, 1, 0.3, 0.02]),
    scale=st.sampled_from([0.05, 1, 30]),
)
def test_blockwise_updates_match_reference_sgd(seed, n_rows, fraction, scale):
    rng = np.random.default_rng(seed)
    labels = np.array(list("abc") * n_rows, object)[:n_rows]
    vectors = scale * np.maximum(
        rng.normal(size=(n_rows, 5)) + (labels == "a")[:, None], 0
    )
    vectors[::4], vectors[1::9] = vectors[0], 0
    keys = rng.integers(SAMPLE_KEY_SPACE, size=n_rows) * (fraction < 1)
    draws = from_matrix(np.ones((n_rows, 1), bool))
    batch = pa.record_batch(
        {"features": from_matrix(vectors), "draws": draws, "key": keys, "hash": keys}
    )
    partitions = [
        [
            Block.pack(label, batch.take(rows))
            for label in "abc"
            if len(rows := indices[labels[indices] == label])
        ]
        for indices in np.array_split(rng.permutation(n_rows), 2)
    ]
    label_pairs = np.array([("a", "b"), ("All", "c"), ("a", "All")], object)
    fits = FitState(
        label0=label_pairs[:, 0],
        label1=label_pairs[:, 1],
        draw=np.zeros(3, int),
        cost0=np.ones(3),
        cost1=np.ones(3),
        step_size=np.ones(3),
        reg_param=np.full(3, 0.01),
        iterations_run=np.zeros(3, int),
        converged=np.zeros(3, bool),
        weights=np.zeros((3, 5)),
    )
    samples = [
        svm.Schedule((30,), batch_fraction=fraction).sample(t) for t in range(1, 31)
    ]
    for sample in samples:
        fits = fits.stepped(
            sum(
                compute_hinge_sums(partition, fits, sample) for partition in partitions
            ),
            tolerance=0,
        )

    for (label0, label1), result in zip(label_pairs, fits.weights):
        task_labels = np.where(np.isin(labels, (label0, label1)), labels, "All")
        signs = (task_labels == label1) * 1.0 - (task_labels == label0)
        weights = np.zeros(5)
        for t, sample in enumerate(samples, 1):
            batch_signs = signs * (
                (keys - sample.start) % SAMPLE_KEY_SPACE < sample.length
            )
            if batch_signs.any():
                neg_gradient = (
                    (batch_signs * (signs * (vectors @ weights) < 1))
                    @ vectors
                    / np.abs(batch_signs).sum()
                )
                weights = (1 - 0.01 / np.sqrt(t)) * weights + neg_gradient / np.sqrt(t)
        np.testing.assert_allclose(result, weights, rtol=1e-9, atol=1e-9)

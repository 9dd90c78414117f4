"""Distributed training loop: cache the examples once, then iterate until every fit has finished."""

from __future__ import annotations

import hashlib
import io
import math
import time
from collections.abc import Iterator
from contextlib import ExitStack
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pelage.arrays import from_matrix, to_matrix
from pelage.operators.blocks import (
    CachedBlocks,
    cached_blocks,
    estimate_partition_count,
)
from pelage.operators.sharing import SideTable
from pelage.operators.svm.state import (
    SAMPLE_KEY_SPACE,
    FitState,
    Sample,
    Schedule,
    compute_hinge_sums,
)
from pelage.runtime import new_shared_path, create_local_dataframe
from pelage.settings import MB, SAVE_SECONDS, WAVE_BYTES
from pelage.storage import Location, escape_glob_path

_FITS_PER_WAVE = 8192
_ROW_GROUP_BYTES = 8 * MB
# A sample overlaps one extra sector (key-range partition), so each iteration reads 25% more than it uses.
_SECTORS_PER_SAMPLE = 4
_MAX_SECTORS = 400

_FIT_ORDER = ("label0", "label1", "draw", "step_size", "reg_param", "cost0", "cost1")
_DEFAULTS = {
    "draw": 0,
    "cost0": 1.0,
    "cost1": 1.0,
    "iterations_run": 0,
    "converged": False,
}
_RESULT_SCHEMA = "model_id bigint, num_iter int, iterations_run int, converged boolean, weights array<double>"


def train(
    examples: DataFrame,
    fits: DataFrame,
    schedule: Schedule,
    dimension: int,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Train ``fits`` on ``examples``. See :class:`TrainingSet` for the input and output schemas."""
    with TrainingSet(examples, dimension, schedule) as training_set:
        return training_set.train(fits, schedule, checkpoint_dir)


class TrainingSet:
    """Context manager that caches training examples on first use and releases them on exit.

    ``examples`` needs a ``label`` and finite ``features`` of the given dimension. An optional boolean
    array ``draws`` marks the draws that train on each example. If ``sampling`` is a mini-batch schedule,
    ``item_id`` is also required, and the cache is partitioned into key ranges (sectors) so that each
    iteration reads only the partitions that overlap its sample.
    """

    def __init__(
        self, examples: DataFrame, dimension: int, sampling: Schedule | None = None
    ) -> None:
        self._spark = examples.sparkSession
        self._examples = examples
        self._dimension = dimension
        self._sampling = sampling if sampling and sampling.is_sampled else None
        self._caches = ExitStack()

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._caches.close()

    def train(
        self, fits: DataFrame, schedule: Schedule, checkpoint_dir: str | None = None
    ) -> DataFrame:
        """Train one model per fit and scheduled iteration count, storing them in the shared directory.

        ``fits`` needs ``label0``, ``label1`` (either may be ``REST_LABEL``), ``step_size`` and ``reg_param``.
        Optional columns are ``draw``, the class weights ``cost0`` and ``cost1``, and the warm-start
        state ``weights``, ``iterations_run`` and ``converged``. Each output row is the fit's row with
        its updated state, its ``num_iter``, and a new zero-based ``model_id``.

        Fits are trained in bounded batches (waves), so their number is not limited by memory. Each batch
        is checkpointed to ``checkpoint_dir``, if set, so a later run with the same examples, fits and
        schedule can resume. Checkpoints for other inputs are ignored.
        """
        if schedule.is_sampled and not self._sampling:
            raise ValueError("This training set was not made for a sampled schedule")
        result_schema = StructType.fromDDL(_RESULT_SCHEMA)
        passthrough_schema = fits.drop(*result_schema.names).schema
        bytes_per_fit = 8 * self._dimension * (len(schedule.stops) + 1)
        fits_per_batch = min(
            max(WAVE_BYTES.get(self._spark) // bytes_per_fit, 1), _FITS_PER_WAVE
        )
        sorted_fits = fits.sort(*(name for name in _FIT_ORDER if name in fits.columns))
        fit_table = SideTable.of(
            sorted_fits, self._dimension if "weights" in fits.columns else 0
        )

        output_dir = Location.of(self._spark, new_shared_path(self._spark, "models"))
        n_models = 0
        for fit_batch in fit_table.batches(fits_per_batch):
            models = pa.concat_tables(
                self._train_wave(
                    fit_batch, passthrough_schema.names, schedule, checkpoint_dir
                )
            )
            _write_models(models, output_dir, first_id=n_models)
            n_models += len(models)
        schema = StructType([*passthrough_schema, *result_schema])
        if n_models == 0:
            return create_local_dataframe(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(escape_glob_path(output_dir))

    def _train_wave(
        self,
        fit_batch: pa.RecordBatch,
        passthrough_columns: list[str],
        schedule: Schedule,
        checkpoint_dir: str | None,
    ) -> Iterator[pa.Table]:
        fits = _read_fits(fit_batch, self._dimension)
        if fits.iterations_run.max() > min(schedule.stops):
            raise ValueError(
                "A fit has already run past the first stop of the schedule"
            )
        snapshots = {stop: np.zeros_like(fits.weights) for stop in schedule.stops}
        file = (
            checkpoint_dir
            and Location.of(self._spark, checkpoint_dir)
            / f"{self._identify(fits, schedule)}.npz"
        )
        state_arrays = [
            fits.iterations_run,
            fits.converged,
            fits.weights,
            *snapshots.values(),
        ]
        if file and file.exists():
            _restore_checkpoint(state_arrays, file)

        checkpoint_interval = SAVE_SECONDS.get(self._spark)
        saved_at = time.monotonic()
        while len(active_indices := fits.due(schedule)):
            active = fits.take(active_indices)
            iteration = int(fits.iterations_run[active_indices[0]]) + 1
            active = active.stepped(
                self._run_pass(active, schedule.sample(iteration)), schedule.tolerance
            )
            fits.put(active_indices, active)
            if iteration in snapshots:
                snapshots[iteration][active_indices] = active.weights
            if file and (
                time.monotonic() - saved_at >= checkpoint_interval
                or not len(fits.due(schedule))
            ):
                _save_checkpoint(state_arrays, file)
                saved_at = time.monotonic()

        for stop, weights in snapshots.items():
            is_finished = fits.iterations_run <= stop
            yield pa.table(
                {name: fit_batch[name] for name in passthrough_columns}
                | {
                    "num_iter": np.full(len(fit_batch), stop, np.int32),
                    "iterations_run": np.minimum(fits.iterations_run, stop).astype(
                        np.int32
                    ),
                    "converged": fits.converged & is_finished,
                    "weights": from_matrix(
                        np.where(is_finished[:, None], fits.weights, weights)
                    ),
                }
            )

    def _run_pass(self, fits: FitState, sample: Sample) -> np.ndarray:
        blocks = CachedBlocks.union(
            [self._sectors[index] for index in sample.sectors(len(self._sectors))]
        )
        return blocks.total(
            partial(compute_hinge_sums, sample=sample), fits, fits.weights.nbytes
        )

    @cached_property
    def _sectors(self) -> list[CachedBlocks]:
        partitions = (
            self._split_by_key() if self._sampling else [self._examples.drop("key")]
        )
        return [
            self._caches.enter_context(cached_blocks(partition))
            for partition in partitions
        ]

    def _split_by_key(self) -> list[DataFrame]:
        """Write the examples once, partitioned by key range (sector), and return one DataFrame per sector."""
        target_sectors = min(
            math.ceil(_SECTORS_PER_SAMPLE / self._sampling.batch_fraction), _MAX_SECTORS
        )
        n_sectors = estimate_partition_count(
            self._spark, 8 * self._dimension * self._examples.count(), target_sectors
        )
        keyed = self._examples.withColumn("key", self._sampling.key("item_id"))
        keyed = keyed.withColumn(
            "sector", F.expr(f"key * {n_sectors} div {SAMPLE_KEY_SPACE}")
        )
        staging_dir = new_shared_path(self._spark, "sectors")
        keyed.write.partitionBy("sector").parquet(staging_dir)
        staged = self._spark.read.schema(keyed.schema).parquet(
            escape_glob_path(staging_dir)
        )
        return [staged.where(F.col("sector") == sector) for sector in range(n_sectors)]

    def _identify(self, fits: FitState, schedule: Schedule) -> str:
        """Return the checkpoint key for a batch of fits: a hash of every input that affects its result."""
        digest = hashlib.sha256(
            f"{CachedBlocks.union(self._sectors).checksum} {schedule}".encode()
        )
        for column in vars(fits).values():
            digest.update(
                repr(column.tolist()).encode()
                if column.dtype == object
                else column.tobytes()
            )
        return digest.hexdigest()


def _save_checkpoint(arrays: list[np.ndarray], file: Location) -> None:
    buffer = io.BytesIO()
    np.savez(buffer, *arrays)
    file.write([buffer.getbuffer()])


def _restore_checkpoint(arrays: list[np.ndarray], file: Location) -> None:
    with np.load(io.BytesIO(file.read())) as checkpoint:
        for array, values in zip(arrays, checkpoint.values(), strict=True):
            array[:] = values


def _write_models(models: pa.Table, output_dir: Location, first_id: int) -> None:
    ids = pa.array(range(first_id, first_id + len(models)), pa.int64())
    rows_per_group = math.ceil(len(models) * _ROW_GROUP_BYTES / models.nbytes)
    buffer = pa.BufferOutputStream()
    pq.write_table(
        models.append_column("model_id", ids),
        buffer,
        rows_per_group,
        use_dictionary=False,
    )
    (output_dir / f"from-{first_id}.parquet").write([buffer.getvalue()])


def _read_fits(fit_batch: pa.RecordBatch, dimension: int) -> FitState:
    columns = {
        name: np.full(len(fit_batch), default) for name, default in _DEFAULTS.items()
    }
    for name in ("label0", "label1", "step_size", "reg_param", *_DEFAULTS):
        if name in fit_batch.column_names:
            columns[name] = fit_batch[name].to_numpy(
                zero_copy_only=False, writable=True
            )
    weights = np.zeros((len(fit_batch), dimension))
    if "weights" in fit_batch.column_names:
        weights[:] = to_matrix(fit_batch["weights"])
    return FitState(**columns, weights=weights)

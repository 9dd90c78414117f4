"""Test SVM training queries against models fitted individually in NumPy."""

from __future__ import annotations

import inspect
import re
from dataclasses import replace

import numpy as np
import pytest

from pelage.plans import training
from pelage.sources.stored import read_table
from tests.support import plain
from tests.support.compare import assert_rows
from tests.support.plain import NUM_ITERS


def filter_runnable_tasks(tasks: list[plain.Task]) -> list[plain.Task]:
    return [task for task in tasks if task.status == "ok"]


def get_sizes_and_best_result(task: plain.Task) -> tuple:
    status_and_sizes = (task.status, task.n_train, task.n_test)
    if task.status != "ok":
        return (*status_and_sizes, None, None, None, None)
    return (*status_and_sizes, NUM_ITERS.index(task.best()[0]) + 1, *task.best())


def get_saved_models_for_task(task: plain.Task, models: list[dict]) -> list[dict]:
    return [
        m for m in models if {m["label0"], m["label1"]} == {task.class1, task.class2}
    ]


def test_train_svm_matches_reference_for_specified_task(spark, awkward):
    (task,) = [
        task
        for task in plain.build_table_tasks(awkward)
        if task.key == "Abel_vs._k_unit"
    ]
    weight_history = task.path(40, 0.5, 0.1)
    result = training.train_svm(
        spark,
        awkward,
        task=("k_unit", "Abel"),
        num_iter=40,
        step_size=0.5,
        reg_param=0.1,
    )
    metadata = (task.label0, task.label1, len(weight_history) - 1)
    assert_rows(
        result,
        [
            (position, weight, *metadata)
            for position, weight in enumerate(weight_history[-1])
        ],
    )

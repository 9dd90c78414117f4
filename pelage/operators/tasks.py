"""Build the binary classification tasks that models are trained for.

A task is either one-vs-one (kind ``ovo``) or one-vs-all (kind ``ova``). Tasks are derived from
per-class counts, so items are counted once and are not duplicated per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pelage.functions.names import REST_LABEL, task_name
from pelage.operators.ordering import rank_within
from pelage.operators.sharing import join_lookup_table
from pelage.operators.splits import TEST, TRAIN, get_split_assignments
from pelage.runtime import materialize

PAIR, AGAINST_REST = "ovo", "ova"
BOTH_KINDS = (PAIR, AGAINST_REST)

# Unique key of a task and its draw. task_key is ambiguous because a label may contain its separator.
TASK_ID_COLUMNS = ["class1", "class2", "draw"]

_TASK_KIND_EXPR = f"IF(class2 = '{REST_LABEL}', '{AGAINST_REST}', '{PAIR}')"


def add_class_positions(classes: DataFrame) -> DataFrame:
    """Add a zero-based ``position``, in label byte order, to a table with one row per ``label``."""
    ranked = rank_within(classes, [], ["label"], "position")
    return ranked.withColumn("position", F.expr("int(position - 1)"))


def pair_classes(indexed_classes: DataFrame) -> DataFrame:
    """Return each unordered pair of classes once, with their rows as the structs ``first`` and ``second``."""
    left = indexed_classes.selectExpr("struct(*) AS first", "position")
    right = indexed_classes.where("position > 0").selectExpr(
        "struct(*) AS second", "explode(sequence(0, position - 1)) AS position"
    )
    return left.join(right, "position").drop("position")


def count_items_per_class(
    items: DataFrame, splits: Sequence[str] = (TRAIN, TEST)
) -> DataFrame:
    """Return one row per class, with its ``position`` and its item counts per draw and split in ``sizes``."""
    counts = (
        items.select(
            "label", F.posexplode(get_split_assignments(items)).alias("draw", "side")
        )
        .groupBy("label", "draw")
        .agg(*(F.expr(f"count_if(side = '{split}') AS {split}") for split in splits))
    )
    sizes = F.sort_array(F.collect_list(F.struct("draw", *splits)))
    return add_class_positions(counts.groupBy("label").agg(sizes.alias("sizes")))


def list_tasks(
    items: DataFrame,
    kinds: Sequence[str] = BOTH_KINDS,
    holdout_splits: Sequence[str] = (TEST,),
) -> DataFrame:
    """Return one row per draw and task of the given kinds, with its item counts and status.

    Besides ``n_train`` and one count per holdout split, ``n_train1`` and ``n_train2`` count the
    training items of ``class1`` and ``class2``. The ``status`` is ``untrainable`` if either is 0,
    ``untested`` if a holdout split is empty, and otherwise ``ok``.
    """
    if not kinds or not set(kinds) <= set(BOTH_KINDS):
        raise ValueError(f"Task kinds must be among {BOTH_KINDS}: {kinds}")
    splits = (TRAIN, *holdout_splits)
    classes = count_items_per_class(items, splits)
    task_sizes = (
        (
            _build_pairwise_tasks(classes)
            if kind == PAIR
            else _build_one_vs_all_tasks(classes, splits)
        )
        for kind in kinds
    )
    return materialize(
        build_task_rows(reduce(DataFrame.unionByName, task_sizes), holdout_splits)
    )


def build_task_rows(
    task_sizes: DataFrame, holdout_splits: Sequence[str] = (TEST,)
) -> DataFrame:
    """Build task rows from ``class1``, ``class2`` and their per-draw count structs ``sizes1`` and ``sizes2``."""
    is_untested = " OR ".join(
        f"sizes1.{split} + sizes2.{split} = 0" for split in holdout_splits
    )
    return task_sizes.withColumn("task_key", task_name("class1", "class2")).selectExpr(
        "task_key",
        f"{_TASK_KIND_EXPR} AS kind",
        "class1",
        "class2",
        "sizes1.draw AS draw",
        f"sizes1.{TRAIN} AS n_train1",
        f"sizes2.{TRAIN} AS n_train2",
        *(
            f"sizes1.{split} + sizes2.{split} AS n_{split}"
            for split in (TRAIN, *holdout_splits)
        ),
        f"""CASE WHEN sizes1.{TRAIN} = 0 OR sizes2.{TRAIN} = 0 THEN 'untrainable'
                 WHEN {is_untested} THEN 'untested'
                 ELSE 'ok' END AS status""",
    )


def filter_runnable_tasks(tasks: DataFrame) -> DataFrame:
    """Return the tasks that can be both trained and evaluated."""
    return tasks.where("status = 'ok'")


def trainable(tasks: DataFrame) -> DataFrame:
    return tasks.where("status != 'untrainable'")


def untrainable(tasks: DataFrame) -> DataFrame:
    return tasks.where("status = 'untrainable'")


def assign_binary_labels(tasks: DataFrame) -> DataFrame:
    """Add ``label0`` and ``label1``, with their training item counts ``n_label0`` and ``n_label1``.

    The label with more training items gets index 0, with ties broken by byte order,
    matching Spark's ``StringIndexer``.
    """
    class1_is_label0 = "n_train1 > n_train2 OR n_train1 = n_train2 AND class1 < class2"
    return tasks.selectExpr(
        "*",
        f"IF({class1_is_label0}, class1, class2) AS label0",
        f"IF({class1_is_label0}, class2, class1) AS label1",
        "greatest(n_train1, n_train2) AS n_label0",
        "least(n_train1, n_train2) AS n_label1",
    )


def list_label_indexes(tasks: DataFrame) -> DataFrame:
    """Return ``n_train`` and ``label_index`` for each task and label that has training items."""
    unpivot_expr = "stack(2, label0, n_label0, 0D, label1, n_label1, 1D) AS (label, n_train, label_index)"
    return (
        assign_binary_labels(tasks)
        .selectExpr("task_key", "class1", "class2", unpivot_expr)
        .where("n_train > 0")
    )


def list_task_memberships(tasks: DataFrame) -> DataFrame:
    """Return one row per task and member class. ``tasks`` must include both task kinds.

    ``task_label`` is the class's label within the task: its own label or ``REST_LABEL``.
    ``label_index`` is that label's index, or null if it has no training items in the task.
    """
    columns = "(label, class1, class2, task_label)"
    ova_targets = tasks.where(F.col("kind") == AGAINST_REST).selectExpr(
        f"stack(1, class1, class1, class2, class1) AS {columns}"
    )
    # Each class in a pair also belongs to the rest class of the other's one-vs-all task.
    pair_memberships = tasks.where(F.col("kind") == PAIR).selectExpr(
        f"""stack(4, class1, class1, class2, class1,
                     class2, class1, class2, class2,
                     class1, class2, '{REST_LABEL}', '{REST_LABEL}',
                     class2, class1, '{REST_LABEL}', '{REST_LABEL}') AS {columns}"""
    )
    label_indexes = list_label_indexes(tasks).withColumnRenamed("label", "task_label")
    return (
        ova_targets.union(pair_memberships)
        .join(label_indexes, ["class1", "class2", "task_label"], "left")
        .withColumn("task_key", task_name("class1", "class2"))
        .selectExpr(
            "label",
            "task_key",
            f"{_TASK_KIND_EXPR} AS kind",
            "task_label",
            "label_index",
        )
    )


def build_task_examples(
    items: DataFrame, kinds: Sequence[str] = BOTH_KINDS
) -> DataFrame:
    """Return one row per item and task it belongs to, with the columns of :func:`list_task_memberships`.

    Intended as input for external estimators: filter on ``task_key`` and select ``label_index`` and
    ``features``. The built-in trainer does not need it.
    """
    memberships = list_task_memberships(list_tasks(items)).where(
        F.col("kind").isin(*kinds)
    )
    return join_lookup_table(items, memberships, "label")


def _build_pairwise_tasks(classes: DataFrame) -> DataFrame:
    return pair_classes(classes).selectExpr(
        "first.label AS class1",
        "second.label AS class2",
        "inline(arrays_zip(first.sizes, second.sizes)) AS (sizes1, sizes2)",
    )


def _build_one_vs_all_tasks(classes: DataFrame, splits: Sequence[str]) -> DataFrame:
    class_counts = classes.selectExpr("label", "inline(sizes)")
    totals = class_counts.groupBy("draw").agg(
        *(F.expr(f"sum({split}) AS all_{split}") for split in splits)
    )
    rest_count_exprs = (f"all_{split} - {split} AS {split}" for split in splits)
    return class_counts.join(totals, "draw").selectExpr(
        "label AS class1",
        f"'{REST_LABEL}' AS class2",
        f"struct(draw, {', '.join(splits)}) AS sizes1",
        f"struct(draw, {', '.join(rest_count_exprs)}) AS sizes2",
    )

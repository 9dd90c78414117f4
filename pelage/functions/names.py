"""Column expressions for parsing photo file names and building task names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Naming convention: photo "<class>_<number>.jpg" has the feature file "<class>_<number>.jpg.json",
# and a task is "<class>_vs._<class>" (one-vs-one) or "<class>_vs._All" (one-vs-rest).
PHOTO_SUFFIX = ".jpg"
FEATURE_SUFFIX = ".json"
TASK_SEPARATOR = "_vs._"
REST_LABEL = "All"


def file_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def feature_path(photo: Column | str) -> Column:
    """Return the path of a photo's feature file, which is also the photo's ``item_id``."""
    return F.concat(photo, F.lit(FEATURE_SUFFIX))


def photo_path(feature_file: Column | str) -> Column:
    """Return the path of a feature file's source photo."""
    return _drop_last_chars(feature_file, len(FEATURE_SUFFIX))


def label_from_path(
    path: Column | str, suffix: str = PHOTO_SUFFIX + FEATURE_SUFFIX
) -> Column:
    """Extract the class label from a file name by stripping digits, the suffix and surrounding underscores.

    The suffix is removed by length, not matched, and digits are removed at any position. Existing
    datasets were labelled this way, so ``k9_unit_3.jpg.json`` must still map to ``k_unit``.
    """
    without_digits = F.regexp_replace(file_name(path), "[0-9]", "")
    return F.btrim(_drop_last_chars(without_digits, len(suffix)), F.lit("_"))


def is_valid_label(label: Column) -> Column:
    """Check that a label is not null, empty or the reserved one-vs-rest label."""
    return label.isNotNull() & ~label.isin("", REST_LABEL)


def photo_number_sort_key(path: Column | str) -> Column:
    """Build a string sort key from the last number in a file name. Files without a number sort last.

    Numbers can overflow any numeric type, so the key is the count of significant digits
    followed by those digits.
    """
    digits = F.regexp_extract(file_name(path), "([0-9]+)[^0-9]*$", 1)
    significant_digits = F.ltrim(digits, F.lit("0"))
    key = F.concat(
        F.lpad(F.length(significant_digits).cast("string"), 10, "0"), significant_digits
    )
    return F.when(digits == "", "none").otherwise(key)


def task_name(class1: Column | str, class2: Column | str) -> Column:
    return F.concat(class1, F.lit(TASK_SEPARATOR), class2)


def task_classes(label0: Column, label1: Column) -> tuple[Column, Column]:
    """Return a model's two labels in task order: ``REST_LABEL`` last, otherwise byte order."""
    should_swap = (label0 == REST_LABEL) | ((label1 != REST_LABEL) & (label1 < label0))
    return F.when(should_swap, label1).otherwise(label0), F.when(
        should_swap, label0
    ).otherwise(label1)


def _drop_last_chars(text: Column | str, n_chars: int) -> Column:
    return F.left(text, F.length(text) - n_chars)

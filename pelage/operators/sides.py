"""Which of a set of two-label models apply to a class."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np

from pelage.functions.names import REST_LABEL


class LabelSideIndex:
    """An index over the labels of some models or fits, for use inside a task."""

    def __init__(self, label0: Iterable[str], label1: Iterable[str]) -> None:
        self._signs: dict[str, dict[int, float]] = defaultdict(dict)
        for number, (negative, positive) in enumerate(zip(label0, label1)):
            self._signs[negative][number] = -1.0
            self._signs[positive][number] = 1.0

    def of(self, label: str) -> tuple[np.ndarray, np.ndarray]:
        """The models whose task holds this class, and its side in each: -1 is label0, +1 label1."""
        signs = self._signs.get(REST_LABEL, {}) | self._signs.get(label, {})
        numbers = sorted(signs)
        return np.array(numbers, np.intp), np.array(
            [signs[number] for number in numbers]
        )

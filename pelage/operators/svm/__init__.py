"""Train many linear support vector machines at once, using the same algorithm at any data size.

Every fit uses the update rule of MLlib's ``SVMWithSGD``: hinge loss, L2 regularization, no intercept.
With ``s`` = -1 for ``label0`` and +1 for ``label1``, iteration ``t`` computes::

    e = step_size / sqrt(t)
    w = (1 - e * reg_param) * w + (e / n) * sum(s * x for rows with s * dot(w, x) < 1)

Each iteration is one pass over the cached rows: weights are sent to the executors, and only the sums
are returned. All fits share each pass, so rows are not duplicated per classification task. Since ``e``
does not depend on the total iteration count, one run with snapshots covers a grid of iteration counts.
"""

from pelage.operators.svm.state import Schedule
from pelage.operators.svm.trainer import TrainingSet, train

__all__ = ["Schedule", "TrainingSet", "train"]

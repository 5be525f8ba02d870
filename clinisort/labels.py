"""The three class labels and their per-class column names."""

LABELS = (0, 1, 2)
LABEL_NAMES = ("Thyroid Cancer", "Colon Cancer", "Lung Cancer")
LABEL_SUFFIXES = ("thyroid", "colon", "lung")


def per_class(pattern: str) -> tuple[str, ...]:
    """Return one column name per class in label order: ``"p_{}"`` gives ``p_thyroid``, ``p_colon``, ``p_lung``."""
    return tuple(pattern.format(suffix) for suffix in LABEL_SUFFIXES)


PROBABILITY_COLUMNS = per_class("p_{}")
CONFIDENCE_COLUMNS = per_class("confidence_{}")
PERCENTAGE_COLUMNS = per_class("{}_pct")
WEIGHT_COLUMNS = per_class("weight_{}")

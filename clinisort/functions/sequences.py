"""Fixed-length model input: index sequences and one-hot labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinisort.labels import LABELS

SEQUENCE_LENGTH = 500
VOCABULARY_SIZE = 20_000
PADDING_INDEX = 0
UNKNOWN_INDEX = 1
FIRST_WORD_INDEX = 2


def last_elements(array_col: str, length: int = SEQUENCE_LENGTH) -> Column:
    """Return the last ``length`` elements of an array, or the whole array if it is shorter."""
    return F.expr(
        f"slice({array_col}, greatest(size({array_col}) - {length}, 0) + 1, {length})"
    )


def pad_sequence(sequence_col: str, length: int = SEQUENCE_LENGTH) -> Column:
    """Left-pad or left-truncate an index sequence to exactly ``length`` elements."""
    padding = F.expr(
        f"array_repeat({PADDING_INDEX}, greatest({length} - size({sequence_col}), 0))"
    )
    return F.concat(padding, last_elements(sequence_col, length))


def one_hot(label_col: str) -> Column:
    """One-hot encode a label as an array with one element per class."""
    return F.expr(
        f"array({', '.join(f'IF({label_col} = {label}, 1, 0)' for label in LABELS)})"
    )

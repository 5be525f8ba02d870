"""Warnings for rows that need operator attention, with bounded log output."""

import logging

from pyspark.sql import DataFrame

from clinisort.sources.scratch import new_persistent_folder

MAX_LOGGED_ROWS = 20


def log_row_warnings(logger: logging.Logger, message: str, df: DataFrame) -> bool:
    """Log a warning per row and return whether ``df`` has any rows.

    The ``%(column)s`` placeholders in ``message`` are filled from each row. At most ``MAX_LOGGED_ROWS`` rows are
    logged. If there are more, all rows are written to a folder of JSON files and its path is logged.
    """
    head = df.limit(MAX_LOGGED_ROWS + 1).toArrow().to_pylist()
    for row in head[:MAX_LOGGED_ROWS]:
        logger.warning(message, row)
    if len(head) > MAX_LOGGED_ROWS:
        folder = new_persistent_folder(df.sparkSession, "report")
        df.write.json(folder)
        logger.warning("... and more of the same kind; all are listed in %s", folder)
    return bool(head)

"""Named queries. Each takes a session and a data folder (see ``sources.tables``) and returns a DataFrame.

Reports are read-only. Plans that run a job use a working copy in the shared scratch folder and
return the job's output, so the data folder is never modified.

The ``*_sql`` modules contain independent reference implementations in DuckDB SQL; the tests compare the two.
"""

from datetime import UTC, datetime

from clinisort.jobs.daily import manual_run_id

# Default run timestamp and id under which plans store their results.
DRY_RUN_TIME = datetime(2026, 7, 1, 6, tzinfo=UTC)
DRY_RUN_ID = manual_run_id(DRY_RUN_TIME)

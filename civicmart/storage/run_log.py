"""Log each run's progress in the warehouse so that an interrupted run can resume."""

import json
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame

from civicmart.functions.dates import format_run_time
from civicmart.runtime.folder import HadoopFolder
from civicmart.storage.warehouse import Warehouse

RUN_LEVEL_STEP = "run"
STARTED = "started"
COMPLETED = "completed"
STOPPED = "stopped"
FAILED = "failed"

_RUN_LOG_NAME = "run_log"
_SCHEMA = (
    "run_id string, step string, status string, detail string, recorded_at timestamp"
)


class RunLog:
    """The event log of a single run, identified by its job name and run time.

    Each event is written to its own single-line JSON file, so that steps can log concurrently.
    """

    def __init__(self, warehouse: Warehouse, job_name: str, run_time: datetime) -> None:
        self.run_id = f"{job_name}-{format_run_time(run_time)}"
        self._folder = HadoopFolder(
            warehouse.spark, warehouse.path(f"{_RUN_LOG_NAME}/{self.run_id}")
        )

    def record(self, step: str, status: str, detail: str | None = None) -> None:
        """Log a status event for a step, or for the whole run if ``step`` is ``RUN_LEVEL_STEP``."""
        event = {
            "run_id": self.run_id,
            "step": step,
            "status": status,
            "detail": detail,
            "recorded_at": datetime.now(UTC).isoformat(),
        }
        self._folder.write_text_at_once(
            f"{step}.{status}.{uuid4().hex}.json", json.dumps(event)
        )

    def completed_steps(self) -> set[str]:
        """Return the steps completed in any attempt of this run."""
        return {
            filename.split(".")[0]
            for filename in self._folder.find(f"*.{COMPLETED}.*.json")
        }


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Read the logged events of all runs."""
    reader = warehouse.spark.read.schema(_SCHEMA).option("recursiveFileLookup", True)
    return reader.json(warehouse.path(_RUN_LOG_NAME))

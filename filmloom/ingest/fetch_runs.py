"""Track fetch run completion to decide whether to resume an interrupted run or start a new one."""

import uuid

from pyspark.sql import SparkSession

from filmloom.location import Location


class FetchRun:
    """The active run in a folder of runs. Resumes the latest run if it is unfinished, otherwise starts a new one."""

    def __init__(self, spark: SparkSession, folder: str):
        existing_runs = sorted(
            name for name in Location(spark, folder).names() if name.startswith("run-")
        )
        if (
            existing_runs
            and not Location(spark, f"{folder}/{existing_runs[-1]}/_finished").exists()
        ):
            self.name = existing_runs[-1]
        else:
            run_number = (
                int(existing_runs[-1].split("-")[1]) + 1 if existing_runs else 1
            )
            self.name = f"run-{run_number:06d}-{uuid.uuid4().hex}"
        self.folder = f"{folder}/{self.name}"
        self._marker = Location(spark, f"{self.folder}/_finished")
        Location(spark, self.folder).make_folder()

    def finish(self) -> None:
        """Write the completion marker. Call this only after all outputs derived from the run have been saved."""
        self._marker.make_empty_file()

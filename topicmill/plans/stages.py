"""Resumable execution for jobs with several expensive stages."""

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from topicmill.sources import folders

log = logging.getLogger(__name__)


class StageRunner:
    """Runs each stage of a job unless a previous run completed it with the same inputs.

    A stage overwrites its output directory as its last step, and a marker file is then added. The
    marker's name contains a hash of the input fingerprints and the settings of all stages so far,
    so changing the data or settings invalidates earlier results.
    """

    def __init__(self, spark: SparkSession, out_dir: str, input_paths: Sequence[str]):
        self.spark, self.out_dir = spark, out_dir
        fingerprints = [
            folders.get_path_fingerprint(spark, path) for path in input_paths
        ]
        self._history = hashlib.sha256(repr(fingerprints).encode())

    def run(self, name: str, write: Callable[[str], object], **settings) -> str:
        """Call ``write`` with the stage's directory unless up to date, and return the directory."""
        self._history.update(repr((name, sorted(settings.items()))).encode())
        stage_dir = f"{self.out_dir}/{name}"
        marker_path = f"{stage_dir}/_FINISHED-{self._history.hexdigest()[:16]}"
        if folders.exists(self.spark, marker_path):
            log.info("stage %s is already finished", name)
        else:
            write(stage_dir)
            folders.touch(self.spark, marker_path)
        # Hash the marker's fingerprint so that rerunning a stage invalidates all downstream stages.
        self._history.update(
            repr(folders.get_path_fingerprint(self.spark, marker_path)).encode()
        )
        return stage_dir

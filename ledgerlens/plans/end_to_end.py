"""End-to-end pipeline from CSV exports to all layers, reports, the risk mart and a saved model."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from ledgerlens.ml.classifier import RUN_RECORD
from ledgerlens.plans import layers, models, profiling, risk_mart
from ledgerlens.sources import files
from ledgerlens.sources.exports import read_exports
from ledgerlens.sources.layers import read_layer
from ledgerlens.sources.metric_log import MetricLog

# Jobs in execution order. Each writes to a folder of the same name.
JOBS = ("bronze", "silver", "features", "reports", "users", "gold", "model")

_log = logging.getLogger(__name__)


class _Job(NamedTuple):
    build: Callable[[SparkSession, str, str], object]
    reads: str | None
    folders: Collection[str] = ("",)


@dataclass(frozen=True)
class Lake:
    """The output folder of a pipeline run: one subfolder per job, plus the metric log."""

    spark: SparkSession
    root: str
    catalog_prefix: str = ""

    def path(self, job: str) -> str:
        """Return the job's output path."""
        return f"{self.root}/{job}"

    @property
    def metric_log(self) -> MetricLog:
        """The metric log that training runs append to."""
        return MetricLog(self.spark, self.path("metric_log"))

    def layer(self, job: str) -> DataFrame:
        """Read the output of the bronze, silver, features, users or gold job."""
        folder = f"{job}/{risk_mart.TABLE_FOLDER}" if job == "gold" else job
        return read_layer(self.spark, self.path(folder))

    def run(
        self, source: str, jobs: Collection[str] = JOBS, resume: bool = False
    ) -> list[str]:
        """Run ``jobs`` on the exports at ``source`` and return the names of those that ran.

        With ``resume``, a job is skipped if it finished and its input has not been rebuilt since.
        """
        if unknown := set(jobs) - set(JOBS):
            raise ValueError(
                f"unknown jobs {sorted(unknown)}; choose from {list(JOBS)}"
            )
        executed_jobs = []
        for name in (name for name in JOBS if name in jobs):
            job = self._jobs[name]
            if resume and job.reads not in executed_jobs and self.is_finished(name):
                _log.info("%s is finished; skipping it", name)
                continue
            if job.reads and not self.is_finished(job.reads):
                raise RuntimeError(
                    f"{name} reads {job.reads}, which is unfinished or out of date"
                )
            _log.info("building %s", name)
            job.build(
                self.spark,
                self.path(job.reads) if job.reads else source,
                self.path(name),
            )
            executed_jobs.append(name)
        if "model" in jobs and "model" not in executed_jobs:
            models.log_stored_run(self.path("model"), self.metric_log)
        return executed_jobs

    def score(self, source: str, target: str) -> DataFrame:
        """Score the new transfers and cash-outs at ``source``, using silver as their history."""
        incoming_df = read_exports(self.spark, source)
        return models.score_loads(
            self.layer("silver"), incoming_df, self.path("model"), target
        )

    def is_finished(self, job: str) -> bool:
        """Return whether the job's output is complete and no older than any upstream output."""
        finished_at = self._finished_at(job)
        upstream = self._jobs[job].reads
        if finished_at is None or upstream is None:
            return finished_at is not None
        return self.is_finished(upstream) and finished_at >= self._finished_at(upstream)

    def inventory(self) -> DataFrame:
        """Return a one-row summary of a completed run, computed from its stored outputs."""
        gold = self.layer("gold")
        dfs_to_count = {
            "bronze_rows": self.layer("bronze"),
            "silver_rows": self.layer("silver"),
            "feature_rows": self.layer("features"),
            "user_rows": gold,
            "flagged_users": gold.filter(col("rule_risk_flag") == 1),
        }
        report_count = sum(
            files.get_completion_time(self.spark, self.path(f"reports/{name}"))
            is not None
            for name in profiling.REPORTS
        )
        return models.read_run_record(self.spark, self.path("model")).select(
            *(
                df.agg(count("*")).scalar().alias(name)
                for name, df in dfs_to_count.items()
            ),
            lit(report_count).cast("long").alias("report_count"),
            self.metric_log.read().agg(count("*")).scalar().alias("log_rows"),
            "cutoff_step",
            "reg_param",
            "l1_ratio",
            "AUC",
        )

    def _finished_at(self, job: str) -> int | None:
        """Return the earliest completion time of the job's outputs, or None if any is incomplete."""
        folders = (f"{self.path(job)}/{name}" for name in self._jobs[job].folders)
        completion_times = [
            files.get_completion_time(self.spark, folder) for folder in folders
        ]
        return None if None in completion_times else min(completion_times)

    @property
    def _jobs(self) -> dict[str, _Job]:
        train = partial(models.train_model, log=self.metric_log)
        build_mart = partial(risk_mart.build_risk_mart, prefix=self.catalog_prefix)
        report_folders = [*profiling.REPORTS, profiling.SUMMARY]
        return {
            "bronze": _Job(layers.build_bronze, None),
            "silver": _Job(layers.build_silver, "bronze"),
            "features": _Job(layers.build_features, "silver"),
            "reports": _Job(profiling.write_profile, "silver", report_folders),
            "users": _Job(layers.build_user_features, "silver"),
            "gold": _Job(
                build_mart, "users", [risk_mart.TABLE_FOLDER, risk_mart.CHECKS_FOLDER]
            ),
            "model": _Job(train, "features", [RUN_RECORD]),
        }

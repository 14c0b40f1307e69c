"""Reload the star schema in six stages, checkpointed to Parquet so that an interrupted run can be resumed.

A stage's outputs and its completion marker are committed atomically in the work folder, so partial output from an
interrupted stage is never read. Use a separate work folder for each daily load.
"""

import logging
import posixpath
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.legacy.facts import count_failed_lookups
from tallyhouse.legacy.lines import clean
from tallyhouse.legacy.schema import STAR, filter_valid_lines, rejected_lines
from tallyhouse.legacy.star import resolve_star_target
from tallyhouse.operators.frames import row_counts, union_all
from tallyhouse.plans.retries import RetryPolicy
from tallyhouse.plans.star_reload import (
    DIMENSION_BUILDERS,
    build_dimensions,
    build_fact,
    require_non_empty_fact,
    create_scratch_target,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.published import DraftVersion, PublishedFolder
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.sheets import union_sheets
from tallyhouse.sources.tables import read_yearly_sheets
from tallyhouse.sources.targets import Target

log = logging.getLogger(__name__)

STAGES = ("extract", "transform", "build_dimensions", "build_fact", "load", "validate")


class RunInterrupted(BaseException):
    """Simulates an interrupt, aborting the run immediately without a retry."""


@dataclass(frozen=True)
class StagedReload:
    """A resumable reload of the star schema.

    The `before_finish` hook is called with the stage name after a stage runs, before it is marked as finished.
    """

    spark: SparkSession
    data_dir: str
    work_folder: str
    target: Target
    retries: RetryPolicy = RetryPolicy()
    before_finish: Callable[[str], None] | None = None

    @property
    def work(self) -> PublishedFolder:
        return PublishedFolder(self.spark, self.work_folder)

    def finished(self) -> dict[str, int]:
        """Map each finished stage to the number of the run that completed it."""
        return self.work.current().notes.get("finished", {})

    def resume(self) -> None:
        """Run the stages that are not finished yet."""
        finished = self.finished()
        self.run_stages(*[stage for stage in STAGES if stage not in finished])

    def run_stages(self, *stages: str) -> None:
        """Run only the given stages from their upstream checkpoints. Downstream stages are marked as unfinished."""
        with self.work.change() as draft:
            draft.notes["run"] = draft.notes.get("run", 0) + 1
        for stage in stages:
            pending_upstream = set(STAGES[: STAGES.index(stage)]) - set(self.finished())
            if pending_upstream:
                raise ValueError(
                    f"{stage} can't start before {min(pending_upstream, key=STAGES.index)} has finished"
                )
            self.retries.run(stage, lambda stage=stage: self._attempt(stage))
            log.info("finished %s", stage)

    def progress(self) -> DataFrame:
        """Return one row per finished stage with its run number and output row count."""
        checkpoint = self.work.current()
        finished = self.finished()
        published = self.target.read() if "load" in finished else {}
        outputs = {
            "extract": lambda: [checkpoint.read("raw")],
            "transform": lambda: [checkpoint.read("clean")],
            "build_dimensions": lambda: map(checkpoint.read, DIMENSION_BUILDERS),
            "build_fact": lambda: [checkpoint.read("fact_sales")],
            "load": published.values,
            "validate": lambda: [published["fact_sales"]],
        }
        counts = row_counts(
            {
                stage: union_all(table.select() for table in outputs[stage]())
                for stage in finished
            }
        )
        run_by_stage = F.map_from_arrays(
            F.lit(list(finished)), F.lit(list(finished.values()))
        )
        return counts.select(
            F.col("name").alias("stage"),
            run_by_stage[F.col("name")].alias("finished_in_run"),
            "row_count",
        )

    def _attempt(self, stage: str) -> None:
        with self.work.change() as draft:
            getattr(self, f"_{stage}")(draft)
            if self.before_finish:
                self.before_finish(stage)
            upstream_runs = {
                name: draft.notes["finished"][name]
                for name in STAGES[: STAGES.index(stage)]
            }
            draft.notes["finished"] = {**upstream_runs, stage: draft.notes["run"]}

    def _extract(self, draft: DraftVersion) -> None:
        draft.put("raw", union_sheets(read_yearly_sheets(self.spark, self.data_dir)))

    def _transform(self, draft: DraftVersion) -> None:
        lines = clean(draft.read("raw"))
        run_concurrently(
            self.spark,
            {
                "clean": lambda: draft.put("clean", filter_valid_lines(lines)),
                "quarantine": lambda: draft.put("quarantine", rejected_lines(lines)),
            },
        )

    def _build_dimensions(self, draft: DraftVersion) -> None:
        build_dimensions(draft.read("clean"), draft.put)

    def _build_fact(self, draft: DraftVersion) -> None:
        fact = build_fact(
            draft.read("clean"), {name: draft.read(name) for name in DIMENSION_BUILDERS}
        )
        log.info(
            "failed lookups: %d products, %d customers",
            *count_failed_lookups(draft.put("fact_sales", fact)),
        )

    def _load(self, draft: DraftVersion) -> None:
        self.target.replace({table.name: draft.read(table.name) for table in STAR})

    def _validate(self, draft: DraftVersion) -> None:
        require_non_empty_fact(self.target)


def star_reload_resume(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Recovery drill: interrupt a staged reload in build_fact, resume it, and report which run completed each stage.

    Verifies on real data and storage that a restart skips finished stages and still publishes the full star schema.
    Without a target, no database is accessed. For the daily load itself, use the `reload --work` command.
    """
    star_target = (
        resolve_star_target(spark, target) if target else create_scratch_target(spark)
    )
    work_folder = posixpath.join(scratch_path(spark, "recovery_drill"), "work")

    def interrupt_build_fact(stage: str) -> None:
        if stage == "build_fact":
            raise RunInterrupted

    with suppress(RunInterrupted):
        StagedReload(
            spark,
            data_dir,
            work_folder,
            star_target,
            before_finish=interrupt_build_fact,
        ).resume()
    second_run = StagedReload(spark, data_dir, work_folder, star_target)
    second_run.resume()
    return second_run.progress()

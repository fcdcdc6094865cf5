"""Run a study's stages into an output directory, with support for resuming interrupted runs."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortline.config import DEFAULT_CONFIG, StudyConfig
from cohortline.functions.reshape import prepend_labels, union_by_name
from cohortline.plans.steps import MEMBER_STAGES, STAGES, STEPS, STEP_BY_OUTPUT, Step
from cohortline.plans.study import Study
from cohortline.sources import files
from cohortline.sources.loading import load_sources
from cohortline.sources.store import StudyStore

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StudyRun:
    """A study and the store that holds its outputs.

    The store records the lineage of each finished step: the settings, source files and upstream results
    it was computed from. A step is reused only if its lineage still matches and its outputs are complete.
    """

    study: Study
    store: StudyStore

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        data_dir: str,
        study_dir: str | None = None,
        config: StudyConfig = DEFAULT_CONFIG,
    ) -> StudyRun:
        """Create a run that reads from `data_dir` and writes to `study_dir`, or by default a new shared directory."""
        return cls(Study.over(spark, data_dir, config), StudyStore(spark, study_dir))

    def load(self, resume: bool = False) -> StudyRun:
        """Copy the source tables into the store and return a run that reads the copy.

        An invalid delivery overwrites nothing. The copy is treated as the same data as the original, so steps
        computed from either are up to date for both.
        """
        return StudyRun(
            Study(
                load_sources(self.study.sources, self.store, resume), self.study.config
            ),
            self.store,
        )

    def on_loaded_sources(self) -> StudyRun:
        """Return a run that reads the store's copy of the source tables."""
        return StudyRun(Study(self.store.sources, self.study.config), self.store)

    def has_begun(self) -> bool:
        """Return whether the store contains any study output, complete or partial."""
        return any(
            files.exists(self.store.spark, self.store.location(output))
            for output in STEP_BY_OUTPUT
        )

    def as_stored(self) -> StudyRun:
        """Return this run with the stored steps' settings, reading the loaded source copy if those steps used it."""
        lineages = [self._record(step.name).get("basis", {}) for step in STEPS]
        stored_settings = {
            name: value
            for lineage in lineages
            for name, value in lineage.get("settings", {}).items()
        }
        config = StudyConfig.from_dict(self.study.config.to_dict() | stored_settings)
        run = StudyRun(Study(self.study.sources, config), self.store)
        loaded_fingerprint = (
            self.store.has_sources()
            and self.store.sources.fingerprint("member_demographics")
        )
        return (
            run.on_loaded_sources()
            if loaded_fingerprint in lineages[0].get("tables", ())
            else run
        )

    def run(self, stages: Sequence[str] = STAGES, resume: bool = False) -> list[str]:
        """Run the given stages in dependency order and return those in which at least one step was computed.

        Other stages are not run; their stored outputs are read. With `resume`, up-to-date steps
        are skipped. An error aborts the run and leaves the failing step unfinished.
        """
        unknown_stages = sorted(set(stages) - set(STAGES))
        if unknown_stages:
            raise ValueError(f"unknown stages: {', '.join(unknown_stages)}")
        steps = [step for step in STEPS if step.stage in stages]
        computed_steps = self._run_steps(steps, reusable=steps if resume else ())
        return list(dict.fromkeys(step.stage for step in computed_steps))

    def build(self, output: str, resume: bool = False) -> DataFrame:
        """Recompute one output and return the stored result. Upstream steps run only if they are stale.

        With `resume`, the output itself is also reused if it is up to date.
        """
        required_names = {STEP_BY_OUTPUT[output].name}
        for step in reversed(STEPS):
            if step.name in required_names:
                required_names.update(step.after)
        steps = [step for step in STEPS if step.name in required_names]
        self._run_steps(steps, reusable=steps if resume else steps[:-1])
        return self.store.read(output)

    def is_current(self, stages: Sequence[str]) -> bool:
        """Return whether all outputs of the given stages are complete and match the current sources and settings."""
        get_fingerprint = cache(self.study.sources.fingerprint)
        return all(
            self._is_current(step, get_fingerprint)
            for step in STEPS
            if step.stage in stages
        )

    def update(
        self, actions: Mapping[str, Callable[[], None]], amendment: str | None = None
    ) -> None:
        """Update the named steps by running `actions` instead of their usual logic. Downstream steps become stale.

        `amendment` identifies any input the actions used beyond this run's source tables. To avoid mixing amended
        and unamended results, all amended steps are recomputed whenever a member-level table has to be.
        """
        get_fingerprint = cache(self.study.sources.fingerprint)
        for step in STEPS:
            if step.name in actions:
                self.compute(
                    step.name,
                    self._basis(step, get_fingerprint),
                    actions[step.name],
                    False,
                    amended=amendment,
                )

    def amendments(self) -> dict[str, str]:
        """Map each step that used inputs beyond the source tables and settings to its `amendment`."""
        return {
            step.name: amendment
            for step in STEPS
            if (amendment := self._record(step.name).get("amended"))
        }

    def compute(
        self,
        name: str,
        lineage: dict[str, Any],
        action: Callable[[], None],
        reusable: bool,
        **metadata: Any,
    ) -> bool:
        """Run `action` and record its `lineage`, unless it is `reusable` and already finished with that lineage."""
        if reusable and self._rests_on(name, lineage):
            _log.info("%s is up to date", name)
            return False
        _log.info("computing %s", name)
        write_record = partial(
            files.write_record, self.store.spark, self._record_path(name)
        )
        write_record({"state": "started"})
        action()
        write_record(
            {
                "state": "finished",
                "result_id": uuid.uuid4().hex,
                "basis": lineage,
                **metadata,
            }
        )
        return True

    def describe(self, outputs: Iterable[str]) -> DataFrame:
        """Return the stage, row count and distinct member count of each output, computed from the stored data."""

        def summarise_output(output: str) -> DataFrame:
            df = self.store.read(output)
            member_count_expr = (
                "count(DISTINCT member_id)"
                if "member_id" in df.columns
                else "bigint(NULL)"
            )
            counts_df = df.selectExpr(
                "count(*) AS n_rows", f"{member_count_expr} AS n_members"
            )
            return prepend_labels(
                counts_df, stage=STEP_BY_OUTPUT[output].stage, output_name=output
            )

        return union_by_name(map(summarise_output, outputs))

    def _run_steps(self, steps: Sequence[Step], reusable: Sequence[Step]) -> list[Step]:
        """Run steps in order. If several read the medical claims, the first to run materializes a shared extract."""
        get_narrowed_study = cache(self.study.narrowed)
        get_fingerprint = cache(self.study.sources.fingerprint)
        amendments = self.amendments()
        member_steps = (step for step in steps if step.stage in MEMBER_STAGES)
        if amendments and not all(
            step in reusable and self._is_current(step, get_fingerprint)
            for step in member_steps
        ):
            steps = [step for step in STEPS if step in steps or step.name in amendments]
            reusable = [step for step in reusable if step.name not in amendments]
        claims_steps = [step for step in steps if "medical_claims" in step.tables]

        def execute_step(step: Step) -> None:
            step.run(
                (
                    get_narrowed_study()
                    if step in claims_steps and len(claims_steps) > 1
                    else self.study
                ),
                self.store,
            )

        def run_if_needed(step: Step) -> bool:
            can_reuse = step in reusable and all(
                self.store.has(output) for output in step.outputs
            )
            return self.compute(
                step.name,
                self._basis(step, get_fingerprint),
                partial(execute_step, step),
                can_reuse,
            )

        return [step for step in steps if run_if_needed(step)]

    def _basis(
        self, step: Step, get_fingerprint: Callable[[str], str]
    ) -> dict[str, Any]:
        settings = self.study.config.to_dict()
        return {
            "settings": {name: settings[name] for name in step.settings},
            "tables": [get_fingerprint(table) for table in step.tables],
            "after": {name: self._record(name).get("result_id") for name in step.after},
        }

    def _is_current(self, step: Step, get_fingerprint: Callable[[str], str]) -> bool:
        return self._rests_on(step.name, self._basis(step, get_fingerprint)) and all(
            map(self.store.has, step.outputs)
        )

    def _rests_on(self, name: str, lineage: dict[str, Any]) -> bool:
        return self._record(name).get("basis") == json.loads(json.dumps(lineage))

    def _record(self, name: str) -> dict[str, Any]:
        return files.read_metadata(self.store.spark, self._record_path(name))

    def _record_path(self, name: str) -> str:
        return self.store.path("progress", f"{name}.json")

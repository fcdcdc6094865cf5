"""Cause-specific and subdistribution hazards for competing risks (Latouche, Allignol, Beyersmann, Labopin and Fine, 2013).

A subdistribution hazard ratio alone cannot distinguish prevention from harm: an exposure that only raises
mortality also lowers the incidence of the outcome. Cause-specific hazards separate the two effects. The two kinds
of hazard are rarely both proportional, so each ratio is reported with a proportional hazards test. The models are
fitted concurrently, each from its own daily aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.reshape import prepend_labels, union_by_name
from cohortline.models.diagnostics import diagnose, diagnose_fine_gray
from cohortline.models.multistate import ABSORBING_STATES
from cohortline.models.terms import build_coefficient_table, hazard_ratio_columns
from cohortline.session import run_concurrently

_MODELS = {
    "cause_specific": diagnose,
    "subdistribution": partial(diagnose_fine_gray, competes="ends_in_rival"),
}


def fit_competing_event_hazards(
    intervals: DataFrame,
    covariates: Mapping[str, str],
    events: Sequence[str] = ABSORBING_STATES,
) -> DataFrame:
    """Return `n_events`, `hr` with its 95% limits, and `drift_p_value` per `event`, `hazard` type and `term`.

    `intervals` is as for `fit_fine_gray`, with a `next_state` that may be one of `events`. Every model reads it,
    so materialize it first. Terms that cannot be estimated, e.g. for an event that never occurs, have null results.
    """
    spark = intervals.sparkSession
    next_state = F.col("next_state")

    def fit_model(event: str, hazard: str) -> DataFrame:
        is_event = next_state.eqNullSafe(event)
        is_competing = next_state.isin(*events) & (next_state != event)
        result = _MODELS[hazard](
            intervals.withColumns(
                {"event": is_event.cast("int"), "ends_in_rival": is_competing}
            ),
            covariates,
        )
        ratios = build_coefficient_table(spark, result.fit).withColumns(
            hazard_ratio_columns()
        )
        ph_tests = result.drift_tests(spark).selectExpr(
            "term", "p_value AS drift_p_value"
        )
        return prepend_labels(
            ratios.join(ph_tests, "term"),
            event=event,
            hazard=hazard,
            n_events=int(result.n_events.sum()),
        )

    results = run_concurrently(
        spark,
        *(partial(fit_model, event, hazard) for event in events for hazard in _MODELS),
    )
    return union_by_name(results).selectExpr(
        "event",
        "hazard",
        "term",
        "bigint(n_events) AS n_events",
        "hr",
        "hr_lci",
        "hr_uci",
        "drift_p_value",
    )

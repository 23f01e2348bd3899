"""Recommend interventions for first-generation risk scores."""

from functools import cached_property

from pyspark.sql import DataFrame

from shiftsignal.functions.frames import aggregate, with_columns, project
from shiftsignal.functions.joins import lookup_join
from shiftsignal.functions.text import literal
from shiftsignal.schemas import EMPLOYEE_KEY

RISK_TYPES = ("flight", "integrity", "workload")
FALLBACK_TEXT = "no intervention needed"
FALLBACK_PRIORITY = 99

_INTERVENTION_STRUCT = "struct(intervention_id, short_text, long_description)"


class Playbook:
    """Map risk scores to a catalog of ``interventions`` using prioritized score ``bands``."""

    def __init__(self, interventions: DataFrame, bands: DataFrame):
        self._interventions = interventions
        self._bands = bands.where("is_active = 1").drop("is_active")

    def suggest(self, scores: DataFrame) -> DataFrame:
        """Add the intervention from the highest-priority band containing each ``risk_score``.

        Scores below ``min_score_to_act`` or outside all bands fall back to "no intervention needed".
        If the catalog lacks that entry, low flight scores get the first active entry instead.
        """
        df = lookup_join(
            scores, self._options, ["risk_type"], lookup_rows=self._band_count
        )
        matching_bands = "filter(bands, b -> risk_score >= b.min_score AND risk_score <= b.max_score)"
        df = with_columns(
            df,
            band=f"if(risk_score >= min_score_to_act, get({matching_bands}, 0), NULL)",
        )
        is_low_flight_risk = "risk_type = 'flight' AND risk_score < min_score_to_act"
        df = with_columns(
            df,
            action=f"coalesce(band.action, fallback, if({is_low_flight_risk}, first_active, NULL))",
        )
        return with_columns(
            df,
            intervention_id="action.intervention_id",
            intervention_short="action.short_text",
            intervention_detail="action.long_description",
            priority=f"coalesce(band.priority, {FALLBACK_PRIORITY})",
        ).drop("bands", "band", "action", "fallback", "first_active")

    def report(self, scores: DataFrame) -> DataFrame:
        """Build report table rows from scores that include employee attributes."""
        return project(
            self.suggest(scores),
            *EMPLOYEE_KEY,
            "department",
            "emp_role",
            "coalesce(site_name, '') AS site_name",
            "risk_score",
            "risk_type",
            "intervention_id",
            "intervention_short",
            "intervention_detail",
            "priority",
            "score_explanation",
        )

    @cached_property
    def _band_count(self) -> int:
        return self._bands.count()

    @cached_property
    def _options(self) -> DataFrame:
        """Lookup table with one row per risk type and its bands sorted by priority.

        Bands are maintained manually, so there are few enough to collect into an array.
        """
        sorted_bands = aggregate(
            self._bands.join(self._interventions, "intervention_id", "left"),
            ["risk_type"],
            bands=f"""sort_array(collect_set(
                struct(priority, min_score, {_INTERVENTION_STRUCT} AS action, max_score)))""",
        )
        fallbacks = aggregate(
            self._interventions.where("is_active = 1"),
            [],
            fallback=f"min(if(short_text RLIKE '(?i){FALLBACK_TEXT}', {_INTERVENTION_STRUCT}, NULL))",
            first_active=f"min({_INTERVENTION_STRUCT})",
        )
        risk_type_expr = f"explode(array({', '.join(map(literal, RISK_TYPES))}))"
        return with_columns(fallbacks, risk_type=risk_type_expr).join(
            sorted_bands, "risk_type", "left"
        )


def resolve_bands(named_bands: DataFrame, interventions: DataFrame) -> DataFrame:
    """Resolve each band's ``short_text`` to the lowest matching active ``intervention_id``.

    Bands that match no active intervention are dropped.
    """
    intervention_ids = aggregate(
        interventions.where("is_active = 1"),
        ["short_text"],
        intervention_id="min(intervention_id)",
    )
    return project(
        named_bands.join(intervention_ids, "short_text"),
        "risk_type",
        "min_score",
        "max_score",
        "intervention_id",
        "priority",
        is_active="1",
    )

"""Dependency graph of the pipeline stages between raw punches and metrics."""

from functools import cached_property, partial

from pyspark.sql import DataFrame

from shiftsignal.functions.frames import aggregate, project, reuse_shuffle
from shiftsignal.functions.joins import hash_join, lookup_join
from shiftsignal.operators import (
    absences,
    burnout,
    calendars,
    employees,
    flight,
    fraud,
    periods,
    window_scores,
    windows,
)
from shiftsignal.operators.day_sets import (
    compute_daily_headcounts,
    day_sets,
    explode_day_sets,
)
from shiftsignal.operators.sessions import (
    daily_sessions,
    door_ranks,
    to_paired_session_schema,
)
from shiftsignal.operators.settings import Settings
from shiftsignal.schemas import (
    ATTRIBUTE_COLUMNS,
    CLIENT_KEY,
    EMPLOYEE_KEY,
    EMPLOYEE_DAY_KEY,
)
from shiftsignal.sources.scratch import checkpoint
from shiftsignal.sources.tables import create_empty_table


class Workforce:
    """Pipeline stages derived from a set of clients' punches, each built on first access.

    Stages are lazy DataFrames unless noted otherwise. A job that has materialized a stage assigns
    the result to the stage's attribute, so that stages built afterwards read it instead.
    """

    def __init__(
        self, punches: DataFrame, settings: Settings, roster: DataFrame | None = None
    ):
        self.punches = punches
        self.settings = settings
        if roster is not None:
            self.roster = roster

    def use_sessions(self, sessions: DataFrame) -> None:
        """Use these sessions for downstream stages, including attendance days and presence."""
        self.sessions = self.days = sessions
        self.presence = calendars.count_daily_presence(sessions)

    def rank_doors(self) -> None:
        """Rank the doors eagerly. Costs a single-column scan, which pays off if doors are used."""
        self.sessions = daily_sessions(self.punches, door_ranks(self.punches))

    def share_sessions(self, *columns: str) -> None:
        """Prune sessions to these columns and repartition by employee once for all stages."""
        pruned = project(self.sessions, *EMPLOYEE_DAY_KEY, *columns)
        self.use_sessions(
            reuse_shuffle(pruned.repartition(*EMPLOYEE_KEY), EMPLOYEE_KEY)
        )

    def settle_profiles(self) -> None:
        """Checkpoint the profiles and derive the spans from them, saving a scan of the punches."""
        self.profiles = checkpoint(self.profiles)
        self.spans = employees.get_spans_from_profiles(self.profiles)

    def only(self, clients: DataFrame, client_count: int) -> "Workforce":
        """Return a workforce filtered to the given clients, reusing already computed stages."""
        filter_clients = partial(of_clients, clients=clients, client_count=client_count)
        subset = Workforce(filter_clients(self.punches), self.settings, self.roster)
        subset.use_sessions(filter_clients(self.sessions))
        subset.spans = filter_clients(self.spans)
        subset.packed_calendars, subset.profiles = self.packed_calendars, self.profiles
        return subset

    def as_of(self, cutoffs: DataFrame) -> "Workforce":
        """Return a point-in-time snapshot of the workforce at each client's ``as_of`` date.

        Existing sessions and postings are filtered rather than recomputed. The snapshot's profiles
        contain only the key and attribute columns.
        """
        cutoff_count = cutoffs.count()

        def filter_to_cutoff(rows: DataFrame, date_col: str) -> DataFrame:
            joined = lookup_join(
                rows, cutoffs, spread_by=f"emp_id, {date_col}", lookup_rows=cutoff_count
            )
            return joined.where(f"{date_col} <= as_of").select(*rows.columns)

        snapshot = Workforce(
            filter_to_cutoff(self.punches, "event_date"), self.settings, self.roster
        )
        snapshot.use_sessions(filter_to_cutoff(self.sessions, "work_day"))
        span_aggs = {"first_day": "min(work_day)", "last_day": "max(work_day)"}
        snapshot.spans = reuse_shuffle(
            aggregate(snapshot.sessions, EMPLOYEE_KEY, **span_aggs), EMPLOYEE_KEY
        )
        profiles = employees.profiles(filter_to_cutoff(self.postings, "first_day"))
        snapshot.profiles = profiles.select(*EMPLOYEE_KEY, *ATTRIBUTE_COLUMNS)
        return snapshot

    @cached_property
    def roster(self) -> DataFrame:
        """Employee start dates. Empty by default, so start dates fall back to the first punch."""
        return create_empty_table(self.punches.sparkSession, "employees")

    @cached_property
    def sessions(self) -> DataFrame:
        """One session per employee and day worked."""
        return daily_sessions(self.punches)

    @cached_property
    def postings(self) -> DataFrame:
        """The departments, roles and sites recorded on each employee's punches."""
        return employees.postings(self.punches)

    @cached_property
    def profiles(self) -> DataFrame:
        """One profile row per employee."""
        return employees.profiles(self.postings)

    @cached_property
    def day_sets(self) -> DataFrame:
        """Each employee's attendance days, derived from punches without building sessions."""
        return reuse_shuffle(
            day_sets(self.punches.withColumnRenamed("event_date", "work_day")),
            EMPLOYEE_KEY,
        )

    @cached_property
    def days(self) -> DataFrame:
        """One row per employee and day worked, for stages that need no time or door columns."""
        return explode_day_sets(self.day_sets)

    @cached_property
    def spans(self) -> DataFrame:
        """Each employee's first and last attendance date."""
        return self.day_sets.drop("day_set")

    @cached_property
    def clients(self) -> DataFrame:
        """Each client's first and last attendance date and headcount."""
        return reuse_shuffle(employees.compute_client_spans(self.spans), CLIENT_KEY)

    @cached_property
    def presence(self) -> DataFrame:
        """Number of employees present per client and day, omitting days with no attendance."""
        return compute_daily_headcounts(self.day_sets, CLIENT_KEY, "present_emp")

    @cached_property
    def packed_calendars(self) -> DataFrame:
        """The company calendars, one row each."""
        return calendars.packed_calendars(self.presence, self.clients, self.settings)

    @cached_property
    def calendar(self) -> DataFrame:
        """The company calendars, one row per date."""
        return calendars.org_calendar(self.packed_calendars)

    @cached_property
    def workdays(self) -> DataFrame:
        """Each company's workdays, encoded as flags."""
        return calendars.build_workday_index(self.packed_calendars)

    @cached_property
    def dept_calendar(self) -> DataFrame:
        """Department calendars."""
        members = reuse_shuffle(
            employees.get_latest_departments(self.postings), EMPLOYEE_KEY
        )
        return calendars.dept_calendar(self.day_sets, members, self.settings)

    @cached_property
    def employee_calendar(self) -> DataFrame:
        """Employee calendars in which only days present count as working days."""
        return calendars.employee_calendar(self.day_sets, self.workdays)

    @cached_property
    def pattern_calendar(self) -> DataFrame:
        """Employee calendars in which usual weekdays also count as working days."""
        return calendars.weekday_pattern_calendar(self.schedules, self.workdays)

    @cached_property
    def schedules(self) -> DataFrame:
        """Each employee's expected and actual attendance, with their client's analysis windows."""
        clients = hash_join(self.clients, self.client_windows, CLIENT_KEY)
        schedules = calendars.build_employee_schedules(
            self.day_sets, clients, self.settings
        )
        return reuse_shuffle(schedules.repartition(*EMPLOYEE_KEY), EMPLOYEE_KEY)

    @cached_property
    def absence_spells(self) -> DataFrame:
        """Absence spells inferred from the punches."""
        return absences.absence_spells(
            self.day_sets, self.packed_calendars, self.settings
        )

    @cached_property
    def client_windows(self) -> DataFrame:
        """Each client's baseline and recent analysis windows."""
        return windows.analysis_windows(self.clients, self.settings)

    @cached_property
    def employee_windows(self) -> DataFrame:
        """Employee keys joined to their client's analysis windows."""
        return lookup_join(self.spans.select(*EMPLOYEE_KEY), self.client_windows)

    @cached_property
    def window_presence(self) -> DataFrame:
        """The subset of v1 window metrics that needs no time or door columns."""
        return windows.window_presence(self.days, self.employee_windows)

    @cached_property
    def window_metrics(self) -> DataFrame:
        """The v1 window metrics."""
        return windows.window_metrics(
            to_paired_session_schema(self.sessions), self.employee_windows
        )

    def with_company_workdays(self, metrics: DataFrame) -> DataFrame:
        """Add the company's workday count for each window, which the flight score requires."""
        workday_counts = calendars.with_workday_counts(
            hash_join(self.workdays, self.client_windows, CLIENT_KEY)
        )
        return lookup_join(
            metrics, workday_counts.select("client_id", "workdays_b", "workdays_r")
        )

    def flight_scores(self, metrics: DataFrame) -> DataFrame:
        """Compute v1 flight scores from window metrics."""
        return window_scores.flight_scores(
            self.with_company_workdays(metrics), self.settings
        )

    @cached_property
    def periods(self) -> DataFrame:
        """Eligible employees with their individual analysis periods."""
        return periods.build_employee_periods(
            self.spans, self.roster, self.workdays, self.settings
        )

    @cached_property
    def period_metrics(self) -> DataFrame:
        """The v2 period metrics."""
        return periods.period_metrics(self.sessions, self.periods)

    @cached_property
    def model_inputs(self) -> DataFrame:
        """Period metrics with attributes. Checkpointed eagerly, as the models reread them often."""
        return checkpoint(employees.with_attributes(self.period_metrics, self.profiles))

    @cached_property
    def flight_risk(self) -> DataFrame:
        """Flight risk scores."""
        return flight.flight_risk(self.model_inputs, self.settings)

    @cached_property
    def burnout_risk(self) -> DataFrame:
        """Burnout risk scores."""
        return burnout.burnout_risk(self.model_inputs, self.settings)

    @cached_property
    def fraud_measures(self) -> DataFrame:
        """Per-employee measures that the fraud model compares with peers."""
        return fraud.compute_session_measures(self.model_inputs, self.settings)

    @cached_property
    def fraud_risk(self) -> DataFrame:
        """Fraud risk scores."""
        return fraud.fraud_risk(self.fraud_measures)

    @property
    def risks(self) -> dict[str, DataFrame]:
        """Scores from all three models, keyed by model name."""
        return {
            "flight": self.flight_risk,
            "burnout": self.burnout_risk,
            "fraud": self.fraud_risk,
        }


def of_clients(rows: DataFrame, clients: DataFrame, client_count: int) -> DataFrame:
    """Filter employee-level rows to ``clients``, whose row count is ``client_count``."""
    spread_by = ", ".join(
        c for c in ("emp_id", "event_date", "event_time") if c in rows.columns
    )
    client_ids = clients.select("client_id")
    return lookup_join(
        rows, client_ids, how="semi", spread_by=spread_by, lookup_rows=client_count
    )

"""Reading the key/value rows of ``risk_config`` as typed columns, and merging changes into them."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row

from shiftsignal.functions.arithmetic import double, case_when
from shiftsignal.functions.frames import (
    aggregate,
    with_columns,
    explode_variants,
    with_pushdown_barrier,
    project,
)
from shiftsignal.functions.joins import lookup_join
from shiftsignal.functions.parsing import parse_date_as, parse_decimal, parse_integer
from shiftsignal.functions.text import literal, is_in
from shiftsignal.parameters import (
    SETTINGS_BY_KEY,
    READERS,
    Policy,
    Setting,
    get_weight_settings,
)
from shiftsignal.schemas import CLIENT_KEY, OVERRIDABLE_KEYS, SETTING_KEY
from shiftsignal.sources.scratch import checkpoint

# How a stored text becomes a number under each type; a date becomes its day number.
_NUMERIC_PARSE_EXPRS = {
    "int": parse_integer("text"),
    "double": parse_decimal("text"),
    "date": f"unix_date({parse_date_as('text', 'yyyy-mm-dd')})",
}


class Settings:
    """The settings of all clients. A row of ``config`` with a null ``client_id`` is global."""

    def __init__(self, config: DataFrame):
        self._config = config

    def prepare(self) -> None:
        """Read and parse the settings now, and not again in each action of a job that has many."""
        if self._stored:
            self._own_values = checkpoint(self._own_values)

    def attach(self, rows: DataFrame, settings: Sequence[Setting]) -> DataFrame:
        """Add a column for each setting, with the value that holds for the row's client."""
        values = {setting.name: self._typed_value(setting) for setting in settings}
        return with_columns(self._with_own_values(rows, settings), **values).drop(
            "_own"
        )

    def attach_model(self, rows: DataFrame, model: tuple[Setting, ...]) -> DataFrame:
        """Like ``attach`` for a risk model, whose weights are scaled to total 100."""
        return normalize_weights(self.attach(rows, model), model)

    def explain(self, clients: DataFrame, settings: Sequence[Setting]) -> DataFrame:
        """One row per client and setting: the value that holds, and where it comes from."""
        joined = self._with_own_values(clients, settings)
        variants = (
            {
                "config_key": literal(setting.key),
                "policy": literal(setting.policy.value),
                "setting_value": self._number(setting),
                "origin": self._choose(setting, "'client'", "'global'", "'default'"),
            }
            for setting in settings
        )
        return explode_variants(joined, CLIENT_KEY, variants)

    def list_model(self, clients: DataFrame, model: tuple[Setting, ...]) -> DataFrame:
        """One row per client and setting of a risk model, as the model uses it."""
        variants = (
            {
                "setting": literal(setting.name),
                "setting_value": f"double({setting.name})",
            }
            for setting in model
        )
        return explode_variants(self.attach_model(clients, model), CLIENT_KEY, variants)

    @cached_property
    def _parsed(self) -> DataFrame:
        """The rows of known keys, with the ``numbers`` that their text gives under each type."""
        known = self._config.where(is_in("config_key", SETTINGS_BY_KEY))
        numbers = ", ".join(
            f"{number} AS as_{kind}" for kind, number in _NUMERIC_PARSE_EXPRS.items()
        )
        return project(
            project(known, *SETTING_KEY, text="trim(config_value)"),
            *SETTING_KEY,
            numbers=f"struct({numbers})",
        )

    @cached_property
    def _stored(self) -> dict[str, Row]:
        """Per key its global value and how many clients have their own: one row per known key."""
        shared = {
            f"as_{kind}": f"max(if(client_id IS NULL, numbers.as_{kind}, NULL))"
            for kind in _NUMERIC_PARSE_EXPRS
        }
        per_key = aggregate(
            self._parsed, ["config_key"], clients="count(client_id)", **shared
        )
        return {row.config_key: row for row in per_key.collect()}

    @cached_property
    def _own_values(self) -> DataFrame:
        """A map from key to numbers for each client. All lookups of a query share this table."""
        entries = "collect_set(struct(config_key, numbers))"
        return aggregate(self._parsed, CLIENT_KEY, _own=f"map_from_entries({entries})")

    def _is_customized(self, setting: Setting) -> bool:
        if setting.key not in SETTINGS_BY_KEY:
            raise KeyError(f"{setting.key} is not declared in shiftsignal.parameters.")
        return setting.key in self._stored and self._stored[setting.key].clients > 0

    def _global_number(self, setting: Setting) -> float | None:
        if setting.policy is Policy.CLIENT_ONLY or setting.key not in self._stored:
            return None
        return self._stored[setting.key][f"as_{setting.sql_type}"]

    def _with_own_values(
        self, rows: DataFrame, settings: Sequence[Setting]
    ) -> DataFrame:
        if not any(map(self._is_customized, settings)):
            return rows
        return lookup_join(
            rows,
            self._own_values,
            how="left",
            spread_by=next(
                (c for c in ("emp_id", "department") if c in rows.columns), None
            ),
            lookup_rows=sum(key.clients for key in self._stored.values()),
        )

    def _choose(
        self, setting: Setting, if_client: str, if_global: str, if_default: str
    ) -> str:
        """Pick one of three expressions by where the setting's value comes from."""
        inherited = if_default if self._global_number(setting) is None else if_global
        if not self._is_customized(setting):
            return inherited
        if setting.policy is Policy.ORDERED:
            inherited = f"if(_own['{setting.key}'] IS NULL, {inherited}, {if_default})"
        return f"if({_client_value_expr(setting)} IS NULL, {inherited}, {if_client})"

    def _number(self, setting: Setting) -> str:
        shared = double(self._global_number(setting))
        return self._choose(
            setting, _client_value_expr(setting), shared, double(setting.default)
        )

    def _typed_value(self, setting: Setting) -> str:
        if setting.sql_type == "date":
            return f"date_from_unix_date(int({self._number(setting)}))"
        return f"{setting.sql_type}({self._number(setting)})"


def _client_value_expr(setting: Setting) -> str:
    return f"_own['{setting.key}'].as_{setting.sql_type}"


def normalize_weights(rows: DataFrame, model: tuple[Setting, ...]) -> DataFrame:
    """Scale a model's weight columns to total 100, unless their sum is not positive."""
    weights = [setting.name for setting in get_weight_settings(model)]
    scaled = {
        name: f"if(_weights > 0, {name} * 100 / _weights, {name})" for name in weights
    }
    return with_columns(
        with_columns(rows, _weights=" + ".join(weights)), **scaled
    ).drop("_weights")


def find_ignored_settings(config: DataFrame) -> DataFrame:
    """The stored rows that a job silently passes over, with the ``problem`` and who is affected.

    ``ignored_by`` is ``every job``, or else names those of the key's readers that ignore the row.
    """
    opinions = []
    for reader, own in READERS.items():
        per_client = (s.key for s in own if s.policy is Policy.CLIENT_ONLY)
        problems = [
            (
                f"client_id IS NULL AND {is_in('config_key', per_client)}",
                "'only read per client'",
            )
        ]
        for kind in _NUMERIC_PARSE_EXPRS:
            typed = is_in("config_key", (s.key for s in own if s.sql_type == kind))
            problems.append((f"{typed} AND as_{kind} IS NULL", f"'not a valid {kind}'"))
        opinion = (
            f"struct({literal(reader)} AS reader, {case_when(problems)} AS problem)"
        )
        opinions.append(
            f"if({is_in('config_key', (s.key for s in own))}, {opinion}, NULL)"
        )

    numbers = {f"as_{kind}": number for kind, number in _NUMERIC_PARSE_EXPRS.items()}
    rows = with_pushdown_barrier(
        with_columns(with_columns(config, text="trim(config_value)"), **numbers)
    )
    rows = with_pushdown_barrier(
        with_columns(rows, readers=f"array_compact(array({', '.join(opinions)}))")
    )
    rows = with_columns(
        rows, ignoring="filter(readers, reader -> reader.problem IS NOT NULL)"
    )
    return project(
        rows.where("size(readers) = 0 OR size(ignoring) > 0"),
        *config.columns,
        problem="coalesce(get(ignoring, 0).problem, 'no job reads this key')",
        ignored_by="if(ignoring = readers, 'every job', array_join(ignoring.reader, ', '))",
    )


def get_latest_overrides(accepted: DataFrame) -> DataFrame:
    """The settings that accepted load calls pass, the last call winning. Uploads pass none."""
    passed = explode_variants(
        accepted.where("entry_point != 'upload' AND overrides IS NOT NULL"),
        ["client_id", "request_id"],
        (
            {"config_key": literal(key), "passed": f"overrides.{key}"}
            for key in OVERRIDABLE_KEYS
        ),
    )
    return aggregate(
        passed.where("passed IS NOT NULL"),
        SETTING_KEY,
        config_value="max_by(passed, request_id)",
    )


def build_global_changes(config: DataFrame, defaults: DataFrame) -> DataFrame:
    """Address key/value ``defaults`` to the global rows, which may have a null or empty client."""
    stored = config.where("coalesce(client_id, '') = ''").select(*SETTING_KEY)
    return defaults.join(stored, "config_key", "left")


def merge_config(config: DataFrame, changes: DataFrame) -> DataFrame:
    """The settings after an upsert; ``action`` is ``inserted``, ``updated`` or ``kept``."""
    stored = project(
        config, *SETTING_KEY, stored="config_value", changed="string(NULL)"
    )
    changed = project(
        changes, *SETTING_KEY, stored="string(NULL)", changed="config_value"
    )
    return aggregate(
        stored.unionByName(changed),
        SETTING_KEY,
        config_value="coalesce(max(changed), max(stored))",
        action="""CASE WHEN count(changed) = 0 THEN 'kept'
                       WHEN count(stored) = 0 THEN 'inserted'
                       ELSE 'updated' END""",
    )

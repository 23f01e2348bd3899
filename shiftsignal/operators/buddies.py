"""Detect possible buddy punching: employees who repeatedly arrive seconds apart at the same door.

Arrivals are compared only within cells keyed by client, date, door and a time slot of about a
minute, so the cost scales with the number of actual co-arrivals. Skewed cells, e.g. from a clock
reset or a fire drill, are handled by ``_find_co_arrivals_with_skew``. Results are exact either way.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shiftsignal.functions.frames import aggregate, with_columns, partition_by, project
from shiftsignal.functions.joins import lookup_join, merge_join
from shiftsignal.functions.text import is_remote
from shiftsignal.schemas import EMPLOYEE_KEY, EMPLOYEE_DAY_KEY
from shiftsignal.sources.scratch import checkpoint, materialize

MAX_GAP_SECONDS = 10
MIN_DAYS_TOGETHER = 20
CROWD_SIZE_THRESHOLD = 200

_LOCATION_KEY = ["client_id", "work_day", "door_id"]
_PAIR_KEY = [*EMPLOYEE_KEY, "partner"]


def get_first_arrivals(punches: DataFrame, distinct: bool = True) -> DataFrame:
    """Return each employee's earliest punches per day, excluding those at remote or unknown doors.

    Callers that sort the result anyway can disable ``distinct`` and deduplicate more cheaply.
    """
    punch_times = project(
        punches,
        *EMPLOYEE_KEY,
        "event_date AS work_day",
        "door_id",
        arrival="event_time",
    )
    # Spark also applies the rank limit before the shuffle, so few later punches are shuffled.
    arrival_rank = (
        f"rank() OVER (PARTITION BY {', '.join(EMPLOYEE_DAY_KEY)} ORDER BY arrival)"
    )
    first_punches = with_columns(
        punch_times.where("arrival IS NOT NULL"), place=arrival_rank
    ).where("place = 1")
    on_site = first_punches.where(f"door_id != '' AND NOT {is_remote('door_id')}").drop(
        "place"
    )
    return on_site.distinct() if distinct else on_site


def get_candidate_arrivals(
    usual: DataFrame, skewed: DataFrame, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Return the first arrivals that may have a partner.

    ``usual`` and ``skewed`` are the two outputs of ``repartition_by_client_day``. Most employees
    arrive alone, and those arrivals are pruned wherever one partition holds a client's whole day.
    """
    # A leading hash key speeds up the sort, and making it a column lets both windows share that sort.
    location_cols = ", ".join(_LOCATION_KEY)
    arrivals = with_columns(
        get_first_arrivals(usual, distinct=False),
        place_hash=f"xxhash64({location_cols})",
    )
    door_window = (
        f"OVER (PARTITION BY place_hash, {location_cols} ORDER BY arrival, emp_id)"
    )
    deduplicated = with_columns(
        arrivals, repeated=f"emp_id <=> lag(emp_id) {door_window}"
    ).where("NOT repeated")
    nearest_gap = f"least(arrival - lag(arrival) {door_window}, lead(arrival) {door_window} - arrival)"
    candidates = with_columns(deduplicated, gap=nearest_gap).where(f"gap <= {max_gap}")
    return candidates.drop("place_hash", "repeated", "gap").unionByName(
        get_first_arrivals(skewed)
    )


def buddy_pairs(
    arrivals: DataFrame,
    max_gap: int = MAX_GAP_SECONDS,
    min_days: int = MIN_DAYS_TOGETHER,
    crowd_size: int = CROWD_SIZE_THRESHOLD,
) -> DataFrame:
    """Return the employee pairs who arrived together on at least ``min_days`` dates.

    ``arrivals`` is the materialized output of ``get_first_arrivals``. ``crowd_size`` only affects
    how the work is partitioned, never the result.
    """
    co_arrivals = _find_co_arrivals(arrivals, max_gap, min_days, crowd_size)
    # A pair has at most one row per date and door, so one shuffle also covers the distinct count.
    pairs = aggregate(
        co_arrivals.repartition(*_PAIR_KEY),
        _PAIR_KEY,
        together_days="int(count(DISTINCT work_day))",
        first_day="min(work_day)",
        last_day="max(work_day)",
    )
    return pairs.where(f"together_days >= {min_days}").withColumnsRenamed(
        {"emp_id": "emp_a", "partner": "emp_b"}
    )


def shared_arrivals(
    arrivals: DataFrame,
    max_gap: int = MAX_GAP_SECONDS,
    min_days: int = MIN_DAYS_TOGETHER,
) -> DataFrame:
    """Return the employee-days on which an employee arrived with a partner from ``buddy_pairs``."""
    co_arrivals = (
        _find_co_arrivals(arrivals, max_gap, min_days, CROWD_SIZE_THRESHOLD)
        .repartition(*_PAIR_KEY)
        .distinct()
    )
    with_day_counts = with_columns(
        co_arrivals, together_days=f"count(*) OVER ({partition_by(_PAIR_KEY)})"
    )
    employee_days = project(
        with_day_counts.where(f"together_days >= {min_days}"),
        "client_id",
        "work_day",
        emp_id="explode(array(emp_id, partner))",
    )
    return employee_days.distinct()


def _find_co_arrivals(
    arrivals: DataFrame, max_gap: int, min_days: int, crowd_size: int
) -> DataFrame:
    """Return co-arrival dates by pair. Only pairs that reach ``min_days`` are guaranteed complete."""
    skewed_cells = aggregate(
        _with_cell_id(arrivals, max_gap), ["cell"], crowd="count(*)"
    )
    skewed_cells = checkpoint(skewed_cells.where(f"crowd > {crowd_size}"))
    if not skewed_cells.isEmpty():
        return _find_co_arrivals_with_skew(
            arrivals, skewed_cells, max_gap, min_days, crowd_size
        )
    return _find_co_arrivals_in_small_cells(arrivals, max_gap)


def _find_co_arrivals_in_small_cells(arrivals: DataFrame, max_gap: int) -> DataFrame:
    """Find co-arrivals with one shuffle and no join, assuming each cell fits in a single row.

    A pair is matched in the later arrival's cell, so the earlier one may be replicated into it.
    """
    first_slot = _time_slot_expr("arrival", max_gap)
    last_slot = _time_slot_expr(f"arrival + {max_gap}", max_gap)
    cell_key = [*_LOCATION_KEY, "slot"]
    with_slots = with_columns(
        arrivals.dropna(subset=_LOCATION_KEY),
        slot=f"explode(sequence({first_slot}, {last_slot}))",
    )
    partitioned = with_slots.repartition(*cell_key)
    cells = aggregate(
        with_columns(partitioned, cell=_cell_id_expr("slot")),
        ["cell", *cell_key],
        present="collect_list(struct(emp_id, arrival))",
    )
    exploded = project(
        cells.where("size(present) > 1"), *cell_key, "present", "inline(present)"
    )
    pairs = project(exploded, *cell_key, "emp_id", "arrival", other="explode(present)")
    co_arrivals = pairs.where(f"""
        emp_id < other.emp_id AND abs(arrival - other.arrival) <= {max_gap}
        AND slot = {_time_slot_expr("greatest(arrival, other.arrival)", max_gap)}""")
    return project(co_arrivals, *EMPLOYEE_KEY, "other.emp_id AS partner", "work_day")


def _time_slot_expr(time_expr: str, max_gap: int) -> str:
    """Bucket a time into slots wide enough that most arrivals can only match within their own slot."""
    return f"({time_expr}) DIV {6 * max_gap + 1}"


def _cell_id_expr(slot: str) -> str:
    """Hash a location and slot into a key for counting and sorting. Collisions only share a task."""
    return f"xxhash64({', '.join(_LOCATION_KEY)}, {slot})"


def _with_cell_id(arrivals: DataFrame, max_gap: int) -> DataFrame:
    return with_columns(
        arrivals, cell=_cell_id_expr(_time_slot_expr("arrival", max_gap))
    )


def _explode_nearby_cells(arrivals: DataFrame, max_gap: int) -> DataFrame:
    """Replicate each arrival into the one or two cells that could contain a partner."""
    first_slot, last_slot = (
        _time_slot_expr(f"arrival {sign} {max_gap}", max_gap) for sign in "-+"
    )
    with_slots = with_columns(
        arrivals, slot=f"explode(sequence({first_slot}, {last_slot}))"
    )
    return with_columns(with_slots, cell=_cell_id_expr("slot")).drop("slot")


def _join_co_arrivals(
    left: DataFrame, right: DataFrame, on: Sequence[str], max_gap: int
) -> DataFrame:
    """Return the dates on which a ``left`` employee arrived with a ``right`` one with a greater id."""
    partners = right.withColumnsRenamed(
        {"emp_id": "partner", "arrival": "partner_arrival"}
    )
    co_arrivals = merge_join(left, partners, [*on, *_LOCATION_KEY]).where(
        f"emp_id < partner AND abs(arrival - partner_arrival) <= {max_gap}"
    )
    return co_arrivals.select(*_PAIR_KEY, "work_day")


def _find_co_arrivals_with_skew(
    arrivals: DataFrame,
    skewed_cells: DataFrame,
    max_gap: int,
    min_days: int,
    crowd_size: int,
) -> DataFrame:
    """Find all co-arrivals of pairs that can reach ``min_days``, without self-joining rare skewed cells.

    Up to ``min_days - 1`` of each employee's most crowded dates are skipped on the left side of the
    join. Any qualifying pair still matches on some other date, so the skipped dates are checked
    only for those candidates. Remaining skewed cells are salted to spread them across tasks.
    """
    skewed_cell_count = skewed_cells.count()
    left, right = (
        lookup_join(
            assign_cells(arrivals, max_gap),
            skewed_cells,
            ["cell"],
            "left",
            lookup_rows=skewed_cell_count,
        )
        for assign_cells in (_explode_nearby_cells, _with_cell_id)
    )
    skipped_days = checkpoint(_select_days_to_skip(left, min_days))
    num_salts = f"coalesce(int(ceil(crowd / {crowd_size})), 1)"
    skipped_count = skipped_days.count()
    pruned_left = lookup_join(
        left, skipped_days, EMPLOYEE_DAY_KEY, "anti", lookup_rows=skipped_count
    )
    co_arrivals = materialize(
        _join_co_arrivals(
            with_columns(pruned_left, block=f"explode(sequence(0, {num_salts} - 1))"),
            with_columns(right, block=f"pmod(hash(emp_id), {num_salts})"),
            ["cell", "block"],
            max_gap,
        )
    )

    candidates = lookup_join(
        aggregate(co_arrivals, _PAIR_KEY, met_days="count(DISTINCT work_day)"),
        aggregate(skipped_days, EMPLOYEE_KEY, skipped_days="count(*)"),
        EMPLOYEE_KEY,
        spread_by="partner",
    ).where(f"met_days + skipped_days >= {min_days}")
    skipped_arrivals = lookup_join(
        arrivals, skipped_days, EMPLOYEE_DAY_KEY, lookup_rows=skipped_count
    )
    to_check = lookup_join(
        candidates, skipped_arrivals, EMPLOYEE_KEY, spread_by="partner"
    )
    return co_arrivals.unionByName(
        _join_co_arrivals(to_check, arrivals, ["partner"], max_gap)
    )


def _select_days_to_skip(cell_arrivals: DataFrame, min_days: int) -> DataFrame:
    """Select each employee's most crowded dates, where each exceeds their remaining dates combined.

    Below that size, checking a date for every candidate would cost more than joining it directly.
    """
    by_employee = "PARTITION BY client_id, emp_id"
    days = aggregate(
        cell_arrivals.where("crowd IS NOT NULL"), EMPLOYEE_DAY_KEY, crowd="sum(crowd)"
    )
    days = with_columns(
        days,
        skippable=f"row_number() OVER ({by_employee} ORDER BY crowd DESC, work_day) < {min_days}",
    )
    days = with_columns(
        days, other_crowds=f"sum(if(skippable, 0, crowd)) OVER ({by_employee})"
    )
    return project(days.where("skippable AND crowd > other_crowds"), *EMPLOYEE_DAY_KEY)

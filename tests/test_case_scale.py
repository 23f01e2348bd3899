"""Case evidence shuffles only the days under review, and arrivals are shuffled only once."""

from shiftsignal.functions.frames import project
from shiftsignal.operators import buddies, cases
from shiftsignal.operators.sessions import paired_session_days
from shiftsignal.schemas import EMPLOYEE_KEY, EMPLOYEE_DAY_KEY
from shiftsignal.sources.scratch import materialize
from tests.builders import values
from tests.test_expiry_scale import many_punches
from tests.traffic import shuffles


def test_days_outside_flagged_periods_are_not_shuffled(spark):
    punches = many_punches(spark)
    days = materialize(paired_session_days(punches))
    scores = project(
        days.select(*EMPLOYEE_KEY).distinct(),
        *EMPLOYEE_KEY,
        **dict.fromkeys(["department", "emp_role"], "'all'"),
        peer_group_type=repr(next(iter(cases.PEER_LEVELS))),
        risk_score="90",
        risk_type=f"if(emp_id = '0', {cases.LEVELS[-1]!r}, {cases.LEVELS[0]!r})",
        recent_start="DATE '2024-03-01'",
        recent_end="DATE '2024-03-05'",
    )
    scores = materialize(scores)
    shared_arrivals = days.select(*EMPLOYEE_DAY_KEY).where("work_day = '2024-03-05'")
    with shuffles(spark) as metrics:
        evidence = cases.build_case_evidence(scores, days, shared_arrivals, punches)
        peer_counts = values(
            evidence.where("finding = 'shared_arrival'"), "peers_present", "peers_alike"
        )
    assert peer_counts == [(4, 4)] * 10 and metrics.rows < 3_000


def test_buddy_pairs_match_once_across_bucket_boundaries_in_one_shuffle(spark):
    arrivals = spark.range(4_000).selectExpr(
        "'acme' AS client_id",
        "string(id % 2) AS emp_id",
        "DATE '2020-01-01' + int(id DIV 2) AS work_day",
        "'main' AS door_id",
        "int(30000 + id DIV 2 + if(id % 2 = 0, 0, id DIV 2 % 25 - 12)) AS arrival",
    )
    with shuffles(spark) as metrics:
        pairs = values(buddies.buddy_pairs(arrivals), "emp_a", "emp_b", "together_days")
    assert pairs == [("0", "1", 2_000 * 21 // 25)] and metrics.rows < 14_000

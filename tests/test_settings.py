"""Tests for resolving, merging and seeding settings."""

import pytest

from shiftsignal.operators import seeds
from shiftsignal.operators.settings import find_ignored_settings
from shiftsignal.parameters import (
    FRAUD_MODEL,
    Policy,
    declare_settings,
    get_weight_settings,
)
from shiftsignal.plans import configure
from tests.builders import make_df, make_setting, settings, table, values


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (
            Policy.CHAIN,
            {"own": (7, "client"), "bad": (30, "global"), "none": (30, "global")},
        ),
        (
            Policy.ORDERED,
            {"own": (7, "client"), "bad": (50, "default"), "none": (30, "global")},
        ),
        (
            Policy.CLIENT_ONLY,
            {"own": (7, "client"), "bad": (50, "default"), "none": (50, "default")},
        ),
    ],
)
def test_fallback_policies(spark, policy, expected):
    key = "calendar_work_threshold_pct"
    stored_settings = settings(
        spark,
        make_setting("own", key, " 7 "),
        make_setting("bad", key, "abc"),
        make_setting(None, key, "30"),
    )
    clients_df = make_df(
        spark, "client_id string", [(client_id,) for client_id in expected]
    )
    resolved_rows = stored_settings.explain(
        clients_df, declare_settings(policy, **{key: 50})
    ).collect()
    assert {
        row.client_id: (row.setting_value, row.origin) for row in resolved_rows
    } == expected


def test_weights_are_normalized_to_100_only_when_sum_is_positive(spark):
    stored_settings = settings(
        spark, make_setting("negative", "fraud_risk_w_pingpong", "-70")
    )
    clients_df = make_df(spark, "client_id string", [("plain",), ("negative",)])
    sum_expr = " + ".join(weight.name for weight in get_weight_settings(FRAUD_MODEL))
    assert values(
        stored_settings.attach_model(clients_df, FRAUD_MODEL),
        "client_id",
        sum_expr,
        "w_odd_hours",
    ) == [
        ("negative", 0, 15),
        ("plain", pytest.approx(100), pytest.approx(1500 / 95)),
    ]


def test_undeclared_setting_raises_instead_of_using_default(spark):
    with pytest.raises(KeyError):
        settings(spark).attach(
            make_df(spark, "client_id string", []), declare_settings(no_such_key=1)
        )


def test_seeding_is_idempotent_and_preserves_client_overrides(warehouse):
    configure.set_values(warehouse, {"recent_months": "4"}, client_id="acme")
    configure.seed(warehouse)
    table_names = ("risk_config", "interventions", "risk_interventions")
    config, interventions, bands = after_first_seed = [
        values(warehouse.read(name)) for name in table_names
    ]
    configure.seed(warehouse)

    assert [values(warehouse.read(name)) for name in table_names] == after_first_seed
    assert {("acme", "recent_months", "4"), (None, "recent_months", "3")} <= set(config)
    assert len(config) == 1 + len(seeds.GENERAL_SETTINGS) + len(seeds.MODEL_SETTINGS)
    assert (len(interventions), len(bands)) == (21, 33)


def test_audit_reports_which_consumer_ignores_a_setting(spark):
    config = [
        make_setting(value, "calendar_work_threshold_pct", value)
        for value in ("37", "37.5", "x")
    ]
    assert values(
        find_ignored_settings(table(spark, "risk_config", config)),
        "client_id",
        "ignored_by",
    ) == [
        ("37.5", "company calendar"),
        ("x", "every job"),
    ]

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from spokehouse.members.exports import build_change_set, build_user_history
from tests.samples import membership, user
from tests.support import raw, values

RUN_TIMES = T1, T2, T3 = [datetime(2022, month, 1) for month in (1, 4, 7)]
DAY = timedelta(days=1)
CASUAL = {"membership_id": None}

# Per-user overrides of the default account fields for each of the three snapshot runs.
ACCOUNT_HISTORIES = {
    "steady": [{}, {}, {}],
    "mover": [{}, {"ciudad_registro": "Puerto"}, {}],
    "ageing": [
        {},
        {"edad_cliente": 31},
        {"edad_cliente": 31, "email_cliente": "new@mail.example"},
    ],
    "leaver": [{}, CASUAL, CASUAL],
    "joiner": [CASUAL, {}, {}],
    "cardless": [{"tipo_tarjeta": None}, {"tipo_tarjeta": None}, {}],
    "casual": [CASUAL, CASUAL, CASUAL],
}


@pytest.fixture
def exports(spark):
    users = [
        user(user_id, exported_at=run_time, **overrides)
        for user_id, history in ACCOUNT_HISTORIES.items()
        for run_time, overrides in zip(RUN_TIMES, history)
    ]
    memberships = [
        membership(user_id, exported_at=run_time)
        for user_id in ACCOUNT_HISTORIES
        for run_time in RUN_TIMES
    ]
    return raw(spark, "user_exports", *users), raw(
        spark, "membership_exports", *memberships
    )


def test_change_set_matches_user_history_versions(exports):
    changes_df = build_change_set(*exports)
    new_versions_df = changes_df.filter("action IN ('inserted', 'changed')")
    versions = values(build_user_history(*exports), "user_id", "valid_from")
    assert values(new_versions_df, "user_id", "run_at") == versions
    assert values(
        changes_df.filter("action IN ('absent', 'untracked_only')"), "user_id", "run_at"
    ) == [
        ("AGEING", T2),
        ("LEAVER", T2),
        ("LEAVER", T3),
    ]

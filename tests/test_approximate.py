"""Approximate reports against exact counts computed with DuckDB."""

import math

import numpy as np
import pytest

from matchlake import jobs

from .oracle import duckdb_rows

EVENTS = """
WITH events AS (
    SELECT match_id, seq, any_value(payload)::JSON AS j FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
)
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_players_within_tolerance(spark, tables_root, folder):
    tables_dir = f"{tables_root}/{folder}"
    exact_sql = EVENTS + """
    , ids AS (
        SELECT CAST(timezone('UTC', TRY_CAST(j->>'$._D' AS TIMESTAMPTZ)) AS DATE) AS day,
               unnest([j->>'$.character.accountId', j->>'$.attacker.accountId',
                       j->>'$.victim.accountId', j->>'$.killer.accountId']) AS account_id
        FROM events
    )
    SELECT day, count(DISTINCT account_id) FROM ids
    WHERE day IS NOT NULL AND account_id IS NOT NULL GROUP BY day
    """
    _, exact_rows = duckdb_rows(exact_sql, tables_dir)
    exact = {d: n for d, n in exact_rows}
    got = {r["day"]: r["players"] for r in jobs.approx_daily_players(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        allowed = 0.05 * n if n >= 1000 else 50
        assert abs(got[day] - n) <= allowed, (day, got[day], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_damage_quantiles_within_one_percent_of_rank(spark, tables_root, folder):
    tables_dir = f"{tables_root}/{folder}"
    values_sql = EVENTS + """
    SELECT j->>'$.damageTypeCategory', list(TRY_CAST(j->>'$.damage' AS DOUBLE) ORDER BY TRY_CAST(j->>'$.damage' AS DOUBLE))
    FROM events
    WHERE j->>'$._T' = 'LogPlayerTakeDamage' AND TRY_CAST(j->>'$.damage' AS DOUBLE) IS NOT NULL
      AND NOT isnan(TRY_CAST(j->>'$.damage' AS DOUBLE))
    GROUP BY 1
    """
    _, rows = duckdb_rows(values_sql, tables_dir)
    exact = {cat: vals for cat, vals in rows}
    got = {r["damage_type_category"]: r for r in jobs.approx_damage_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for cat, vals in exact.items():
        n = len(vals)
        assert got[cat]["damage_events"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            lo, hi = vals[max(0, target - 1 - slack)], vals[min(n - 1, target - 1 + slack)]
            assert lo <= got[cat][col] <= hi, (cat, col, got[cat][col], lo, hi)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_player_strength_solves_its_equations(spark, tables_root, folder):
    tables_dir = f"{tables_root}/{folder}"
    kills_sql = EVENTS + """
    , kills AS (SELECT j->>'$.killer.accountId' AS winner, j->>'$.victim.accountId' AS loser FROM events WHERE j->>'$._T' = 'LogPlayerKill')
    SELECT winner, loser, count(*) FROM kills WHERE winner <> loser GROUP BY winner, loser
    """
    _, pairs = duckdb_rows(kills_sql, tables_dir)
    names = sorted({name for winner, loser, _ in pairs for name in (winner, loser)})
    at = {name: i for i, name in enumerate(names)}
    kills = np.zeros((len(names), len(names)))
    for winner, loser, n in pairs:
        kills[at[winner], at[loser]] = n
    deaths = kills.sum(axis=0)
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * kills / np.maximum(deaths, 1), np.full(len(names), 0.15))
    got = {r.account_id: r for r in jobs.player_strength(spark, tables_dir).collect()}
    assert sorted(got) == names
    for name, i in at.items():
        assert (got[name].kills, got[name].deaths) == (kills[i].sum(), deaths[i])
        assert got[name].score == pytest.approx(exact[i], rel=0.001)

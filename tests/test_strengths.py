"""Team strengths solve their own equations."""

from __future__ import annotations

import random

import pytest

from matchlake.operators.strengths import team_strengths


def test_strengths_agree_with_all_results(spark):
    rng = random.Random(3)
    # Results made up for the test: one team of a small competition meets others often, some hardly at all.
    games = [(1, 2023, h, a, rng.randint(0, h), rng.randint(0, 3)) for h, a in
             [rng.sample(range(1, 7), 2) for _ in range(60)] + [[7, 1], [8, 9]]]
    rows = [*games, (2, 2023, 1, 2, 0, 0), (1, None, 1, 2, 9, 9), (1, 2023, None, 2, 9, 9)]
    schema = "idleague bigint, season int, idhometeam bigint, idawayteam bigint, goalshometeam int, goalsawayteam int"
    found = {(r.idleague, r.season, r.idteam): r for r in team_strengths(spark.createDataFrame(rows, schema)).collect()}
    assert set(found) == {(1, 2023, t) for g in games for t in g[2:4]} | {(2, 2023, 1), (2, 2023, 2)}
    assert found[2, 2023, 1].attack == pytest.approx(1)
    home, away = (sum(g[i] for g in games) / len(games) for i in (4, 5))
    for (league, season, team), row in found.items():
        if league == 1:
            at_home, guest = [g for g in games if g[2] == team], [g for g in games if g[3] == team]
            assert row.matches == len(at_home) + len(guest)
            other = lambda g, i: found[1, 2023, g[i]]
            expected = sum(home * row.attack * other(g, 3).defence for g in at_home) + sum(
                away * row.attack * other(g, 2).defence for g in guest)
            assert sum(g[4] for g in at_home) + sum(g[5] for g in guest) + 5 == pytest.approx(expected + 5 * row.attack, rel=1e-3)
            against = sum(away * other(g, 3).attack * row.defence for g in at_home) + sum(
                home * other(g, 2).attack * row.defence for g in guest)
            assert sum(g[5] for g in at_home) + sum(g[4] for g in guest) + 5 == pytest.approx(against + 5 * row.defence, rel=1e-3)

"""Attack and defence strength of teams, adjusted for the opponents they met.

A match's expected home goals are the competition's mean home goals times the
home team's attack times the away team's defence, and likewise for the away
side. The strengths that agree with all results are found by improving attacks
and defences in turn; each turn is one join and one grouped sum, so a
competition of any size stays spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.standings import team_rows
from matchlake.session import checkpoint_root

COMPETITION = ["idleague", "season"]
TEAM = [*COMPETITION, "idteam"]
#: Improvements of both strengths between two saves of the interim result.
TURNS = 3


def with_known_teams(matches: DataFrame) -> DataFrame:
    """Matches whose competition, season and teams are all known."""
    return matches.dropna(subset=[*COMPETITION, "idhometeam", "idawayteam"])


def mean_goals(results: DataFrame) -> DataFrame:
    """Mean goals of home and away sides per competition and season."""
    return results.groupBy(*COMPETITION).agg(F.avg("goalshometeam").alias("home_mean"), F.avg("goalsawayteam").alias("away_mean"))


def _meetings(results: DataFrame) -> DataFrame:
    """One row for each team and opponent: goals that average teams would score and concede, and the team's totals."""
    sides = team_rows(results, keep=tuple(COMPETITION))
    totals = sides.groupBy(*TEAM).agg(F.count(F.lit(1)).alias("matches"), F.sum("goals_for").alias("scored"),
                                      F.sum("goals_against").alias("conceded"))
    pairs = sides.groupBy(*TEAM, "opponent").agg(F.count_if("is_home").alias("home"), F.count_if(~F.col("is_home")).alias("away"))
    return (pairs.join(mean_goals(results), COMPETITION).join(totals, TEAM)
            .select(*TEAM, "opponent", "matches", "scored", "conceded",
                    (F.col("home") * F.col("home_mean") + F.col("away") * F.col("away_mean")).alias("to_score"),
                    (F.col("home") * F.col("away_mean") + F.col("away") * F.col("home_mean")).alias("to_concede")))


def team_strengths(results: DataFrame, pull: float = 5.0, tolerance: float = 1e-4) -> DataFrame:
    """(idleague, season, idteam, matches, attack, defence) of every team that played.

    For every team, goals scored plus ``pull`` equal its expected goals plus
    ``pull`` times its attack; goals conceded and defence agree in the same way.
    ``pull``, above 0, draws teams with few matches towards 1, the average. The
    search ends when no strength changes by more than the share ``tolerance``.
    """
    checkpoint_root(results.sparkSession)
    meetings = _meetings(with_known_teams(results)).checkpoint()

    def improved(opponents: DataFrame, theirs: str, average: str, goals: str, own: str) -> DataFrame:
        against = opponents.select(*COMPETITION, F.col("idteam").alias("opponent"), theirs)
        expected = F.sum(F.col(average) * F.col(theirs))
        return (meetings.join(against, [*COMPETITION, "opponent"]).groupBy(*TEAM)
                .agg(((F.max(goals) + pull) / (expected + pull)).alias(own)))

    found = meetings.groupBy(*TEAM).agg(F.max("matches").alias("matches")).select(
        "*", F.lit(1.0).alias("attack"), F.lit(1.0).alias("defence"))
    while True:
        defence = found
        for _ in range(TURNS):
            attack = improved(defence, "defence", "to_score", "scored", "attack")
            defence = improved(attack, "attack", "to_concede", "conceded", "defence")
        both = attack.join(defence, TEAM)
        # In the solution, attacks and defences of a competition have equal sums; setting this saves many turns.
        balance = both.groupBy(*COMPETITION).agg(F.sqrt(F.sum("defence") / F.sum("attack")).alias("balance"))
        before = found.select(*TEAM, "matches", F.col("attack").alias("_attack"), F.col("defence").alias("_defence"))
        found = (both.join(balance, COMPETITION).join(before, TEAM)
                 .select(*TEAM, "matches", (F.col("attack") * F.col("balance")).alias("attack"),
                         (F.col("defence") / F.col("balance")).alias("defence"), "_attack", "_defence").checkpoint())
        change = F.greatest(*[F.abs(F.ln(F.col(c) / F.col(f"_{c}"))) for c in ("attack", "defence")])
        if (found.agg(F.max(change)).first()[0] or 0.0) <= tolerance:
            return found.drop("_attack", "_defence")

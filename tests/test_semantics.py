"""Semantics of the core operators on small made-up documents."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Row
from pyspark.sql import functions as F

from matchlake.functions import competition_rank, iso_instant, percent_number, whole_number
from matchlake.operators import fixtures as fx
from matchlake.operators import marts, predictions, standings
from matchlake.operators import statistics as st
from tests.documents import (
    fixture_item,
    fixtures_doc,
    fixtures_frame,
    statistics_doc,
    statistics_frame,
    team_stats,
)

T = datetime


def test_snapshots_newest_run_wins_even_when_it_lands_late(spark):
    run1 = fixtures_doc("k1", T(2023, 1, 10, 8), [fixture_item(1, "Not Started", "2023-01-14T15:00:00+00:00", 10, 20)],
                        date_from="2023-01-03")
    run2 = fixtures_doc("k2", T(2023, 1, 17, 8), [
        fixture_item(1, "Match Finished", "2023-01-14T15:00:00+00:00", 10, 20, 2, 1),
        fixture_item(2, "Not Started", "2023-01-21T15:00:00+00:00", 30, 40),
        fixture_item(2, "Match Postponed", "2023-01-21T15:00:00+00:00", 30, 40)],
        date_from="2023-01-10")
    # A copy of run 1 landing after run 2 still reflects run 1.
    late = fixtures_doc("k1-late", T(2023, 1, 20, 8), [fixture_item(1, "Not Started", "2023-01-14T15:00:00+00:00", 10, 20)],
                        date_from="2023-01-03")
    failed = fixtures_doc("k3", T(2023, 1, 17, 9), [], errors='{"requests":"limit"}')
    docs = fixtures_frame(spark, [run1, run2, run2, late, failed])
    snaps = fx.weekly_snapshots(docs)
    assert snaps.count() == 4  # copies collapse; fixture 2 keeps its first element
    assert snaps.where("idfixture = 2").first()["status"] == "Not Started"
    cur = {r["idfixture"]: r for r in fx.current_fixtures(snaps).collect()}
    assert cur[1]["status"] == "Match Finished" and cur[1]["goalshometeam"] == 2
    assert fx.fixture_rejects(docs).first()["file_key"] == "k3"


def test_kickoff_text_is_not_shifted_but_instant_is_utc(spark):
    df = spark.createDataFrame([("2020-09-13T00:30:00+01:00",), ("bad",), (None,)], "iso string")
    rows = df.select(F.substring("iso", 1, 10).alias("d"), iso_instant("iso").alias("k")).collect()
    assert rows[0]["d"] == "2020-09-13"
    assert rows[0]["k"] == datetime(2020, 9, 12, 23, 30)
    assert rows[1]["k"] is None and rows[2]["k"] is None


def test_parsers(spark):
    df = spark.createDataFrame([(" 7 ",), ("2.0",), ("",), (None,), ("64%",), ("100%",), ("x%",)], "v string")
    got = df.select(whole_number("v").alias("n"), percent_number("v").alias("p")).collect()
    assert [r["n"] for r in got] == [7, None, None, None, None, None, None]
    assert [r["p"] for r in got] == [None, None, None, None, 64.0, 100.0, None]


def test_metrics_by_name_first_occurrence_and_rejects(spark):
    home = team_stats(10, [("Total Shots", "12"), ("Shots on Goal", "6"), ("Shots on Goal", "9"),
                           ("Ball Possession", "64%"), ("Shots insidebox", None)])
    away = team_stats(20, [("Shots on Goal", " 2 "), ("Total Shots", ""), ("Ball Possession", "36%")])
    docs = statistics_frame(spark, [
        statistics_doc(1, T(2023, 1, 17, 9), [home, away]),
        statistics_doc(1, T(2023, 1, 17, 9), [home, away]),
        statistics_doc(2, T(2023, 1, 17, 9), [home]),
        statistics_doc(3, T(2023, 1, 17, 9), []),
        statistics_doc(4, T(2023, 1, 17, 9), [home, away], errors='{"rateLimit":"slow down"}'),
    ])
    rows = st.ingest_statistics(docs).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["shotsongoalhometeam"], r["totalshotshometeam"], r["shotsinsideboxhometeam"]) == (6, 12, None)
    assert (r["shotsongoalawayteam"], r["totalshotsawayteam"]) == (2, None)
    assert (r["ballpossessionhometeam"], r["ballpossessionawayteam"]) == ("64%", "36%")
    reasons = {q["idfixture"]: q["reason"] for q in st.quarantine_statistics(docs).collect()}
    assert reasons == {2: "one_team", 3: "no_teams", 4: "error"}


def test_prediction_lines(spark):
    lines = spark.createDataFrame([
        ("f1", 1, "idfixture,idteam,0.9", T(2023, 1, 1)),
        ("f1", 2, "10,100,1.37\r", T(2023, 1, 1)),
        ("f1", 3, " 10 , 200 , -0.25 ", T(2023, 1, 1)),
        ("f1", 4, "11,100,1e-1", T(2023, 1, 1)),
        ("f1", 5, "11,100", T(2023, 1, 1)),
        ("f2.retry", 1, "10,100,1.40", T(2023, 1, 2)),
    ], "file_key string, line_no int, line string, landed_ts timestamp")
    parsed = predictions.parse_prediction_lines(lines)
    assert parsed.count() == 4
    chosen = {(r["idfixture"], r["idteam"]): r["xgoals"]
              for r in predictions.chosen_predictions(parsed).collect()}
    assert chosen == {(10, 100): 1.40, (10, 200): -0.25, (11, 100): 0.1}


def test_served_rounding_and_constraints(spark):
    cands = spark.createDataFrame([
        Row(idfixture=1, idhometeam=10, idawayteam=20, date="2023-01-14", time="15:00",
            goalshometeam=2, goalsawayteam=1, xgoalshometeam=1.23445, xgoalsawayteam=-0.00005,
            shotsongoalhometeam=1, shotsongoalawayteam=1, shotsinsideboxhometeam=1,
            shotsinsideboxawayteam=1, totalshotshometeam=1, totalshotsawayteam=1,
            ballpossessionhometeam="100%", ballpossessionawayteam="0%"),
        Row(idfixture=2, idhometeam=2 ** 33, idawayteam=20, date="2023-01-14", time="15:00",
            goalshometeam=0, goalsawayteam=0, xgoalshometeam=None, xgoalsawayteam=None,
            shotsongoalhometeam=1, shotsongoalawayteam=1, shotsinsideboxhometeam=1,
            shotsinsideboxawayteam=1, totalshotshometeam=1, totalshotsawayteam=1,
            ballpossessionhometeam="1000%", ballpossessionawayteam="0%"),
    ])
    served = marts.served_match_facts(cands).collect()
    assert len(served) == 1
    assert str(served[0]["xgoalshometeam"]) == "1.2345"
    assert str(served[0]["xgoalsawayteam"]) == "-0.0001"
    rules = {(r["idfixture"], r["rule"]) for r in marts.match_facts_violations(cands).collect()}
    assert rules == {(2, "id_range"), (2, "ballpossessionhometeam_width")}


def test_violations_count_repeated_and_null_keys_like_brute_force(spark):
    base = dict(idhometeam=10, idawayteam=20, date="2023-01-14", time="15:00",
                ballpossessionhometeam="50%", ballpossessionawayteam="50%")
    ids = [1, 1, 1, 2, None, None, 3]
    rows = [dict(base, idfixture=i) for i in ids]
    rows[2]["time"] = "15:00:00"
    cands = spark.createDataFrame(
        rows, "idfixture bigint, idhometeam bigint, idawayteam bigint, date string, "
              "time string, ballpossessionhometeam string, ballpossessionawayteam string")
    got = sorted(((r["idfixture"] or -1), r["rule"], r["rows"])
                 for r in marts.match_facts_violations(cands).collect())
    expected = {}
    for r in rows:
        key = r["idfixture"]
        broken = []
        if key is None:
            broken.append("null_id")
        if len(r["time"]) > 5:
            broken.append("time_width")
        if ids.count(key) > 1:
            broken.append("duplicate_key")
        for rule in broken:
            expected[(key, rule)] = expected.get((key, rule), 0) + 1
    assert got == sorted(((k or -1), rule, n) for (k, rule), n in expected.items())


def test_team_seed_rules(spark):
    seed = spark.createDataFrame([
        (1, "AAA", "Alpha"), (1, "AAA", "Alpha"), (2, "BBB", "Beta"), (2, "BBB", "BETA"),
        (3, None, "Gamma  "), (4, "DDDDD", "Delta"), (2 ** 40, "EEE", "Eps"), (None, "FFF", "Phi"),
    ], "idteam bigint, teamcode string, teamname string")
    served = {r["idteam"]: r for r in marts.team_dimension(seed).collect()}
    assert set(served) == {1, 3}
    assert served[3]["name"] == "Gamma  " and served[3]["code"] is None
    rules = {(r["idteam"], r["rule"], r["rows"]) for r in marts.team_seed_violations(seed).collect()}
    assert rules == {(2, "duplicate_key", 2), (4, "code_width", 1), (2 ** 40, "id_range", 1),
                     (None, "null_id", 1)}


def test_competition_rank_shares_and_skips(spark):
    df = spark.createDataFrame([("a", 9, 3, 5), ("b", 9, 3, 5), ("c", 9, 3, 4), ("d", 12, 0, 1),
                                ("e", 1, -5, 0)],
                               "team string, points int, goal_diff int, goals_for int")
    df = df.withColumn("g", F.lit(1))
    ranks = {r["team"]: r["rank"] for r in
             competition_rank(df, ["g"], ["points", "goal_diff", "goals_for"]).collect()}
    assert ranks == {"d": 1, "a": 2, "b": 2, "c": 4, "e": 5}


def test_poisson_probabilities(spark):
    m = spark.createDataFrame([
        Row(idfixture=1, idleague=1, season=1, idhometeam=1, idawayteam=2, goalshometeam=1,
            goalsawayteam=1, xg_home=0.0, xg_away=-0.3),
        Row(idfixture=2, idleague=1, season=1, idhometeam=1, idawayteam=2, goalshometeam=1,
            goalsawayteam=1, xg_home=1.5, xg_away=1.1)])
    rows = {r["idfixture"]: r for r in standings.outcome_probabilities(m).collect()}
    assert rows[1]["p_draw"] == 1.0 and rows[1]["lambda_away"] == 0.0
    r = rows[2]
    assert math.isclose(r["p_home"] + r["p_draw"] + r["p_away"], 1.0, rel_tol=1e-9)
    # Brute force over the same truncated grid.
    def pmf(lam, k):
        return math.exp(-lam) * lam ** k / math.factorial(k)
    p_home = sum(pmf(1.5, i) * pmf(1.1, j) for i in range(21) for j in range(21) if i > j)
    assert math.isclose(r["p_home"], p_home, rel_tol=1e-12)


def test_head_to_head_ignores_who_was_at_home(spark):
    rows = [Row(idhometeam=5, idawayteam=3, goalshometeam=2, goalsawayteam=0),
            Row(idhometeam=3, idawayteam=5, goalshometeam=1, goalsawayteam=1)]
    swapped = [Row(idhometeam=r.idawayteam, idawayteam=r.idhometeam, goalshometeam=r.goalsawayteam,
                   goalsawayteam=r.goalshometeam) for r in rows]
    a = standings.head_to_head(spark.createDataFrame(rows)).collect()
    b = standings.head_to_head(spark.createDataFrame(swapped)).collect()
    assert a == b
    assert (a[0]["team_a"], a[0]["a_wins"], a[0]["b_wins"], a[0]["draws"]) == (3, 0, 1, 1)


def test_split_is_per_fixture_and_partition_independent(spark):
    rows = spark.range(2000).select(F.floor(F.col("id") / 2).alias("idfixture"),
                                    (F.col("id") % 2).alias("idteam"))
    a = predictions.split_train_validation(rows).repartition(7)
    b = predictions.split_train_validation(rows.repartition(3))
    per = a.groupBy("idfixture").agg(F.count_distinct("split").alias("n"))
    assert per.where("n > 1").count() == 0
    assert a.exceptAll(b).count() == 0
    share = a.where("split = 'validation'").count() / 2000
    assert 0.15 < share < 0.25


def test_changed_xg_and_merge(spark):
    schema = "idfixture int, xgoalshometeam decimal(10,4), xgoalsawayteam decimal(10,4), date string"
    from decimal import Decimal as D
    earlier = spark.createDataFrame([(1, None, D("1.0")), (2, D("1.0"), D("1.0")),
                                     (3, None, None)],
                                    "idfixture int, xgoalshometeam decimal(10,4), "
                                    "xgoalsawayteam decimal(10,4)").withColumn("date", F.lit("d"))
    later = spark.createDataFrame([(1, D("0.5"), D("1.0")), (2, D("1.0"), D("1.0")),
                                   (3, None, None), (4, D("2.0"), None)],
                                  "idfixture int, xgoalshometeam decimal(10,4), "
                                  "xgoalsawayteam decimal(10,4)").withColumn("date", F.lit("d"))
    changes = marts.changed_xg(earlier, later).collect()
    assert [c["idfixture"] for c in changes] == [1]
    merged = marts.merge_by_key(earlier, marts.changed_xg(earlier, later)
                                .select("idfixture", "xgoalshometeam", "xgoalsawayteam"))
    assert merged.where("idfixture = 1").first()["xgoalshometeam"] == D("0.5")
    assert merged.count() == 3 and merged.schema.simpleString() == spark.createDataFrame(
        [], schema).schema.simpleString()


def test_approx_distinct_is_exact_when_small_and_close_when_large(spark):
    from matchlake.operators.audit import approx_distinct
    rows = spark.range(200_000).select(
        (F.col("id") % 3).alias("g"), (F.col("id") % 97).alias("small"),
        F.col("id").alias("large"), F.when(F.col("id") % 5 == 0, None).otherwise(F.col("id") % 41)
        .alias("nullable"))
    got = {r["g"]: r for r in approx_distinct(rows, ["g"], {c: F.col(c) for c in
                                                             ("small", "large", "nullable")},
                                              with_rows=True).collect()}
    exact = {r["g"]: r for r in rows.groupBy("g").agg(
        *[F.count_distinct(c).alias(c) for c in ("small", "large", "nullable")]).collect()}
    for g in range(3):
        assert got[g]["small"] == exact[g]["small"]
        assert got[g]["nullable"] == exact[g]["nullable"]
        assert abs(got[g]["large"] - exact[g]["large"]) <= 0.05 * exact[g]["large"]
        assert got[g]["rows"] == rows.where(F.col("g") == g).count()

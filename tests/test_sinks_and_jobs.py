"""Round trips through the file sinks, and idempotent reruns of the landing jobs."""

from __future__ import annotations

import os
import tempfile

from matchlake.plans import serving
from matchlake.schemas import TEAM_MATCH
from matchlake.sources import files


def _fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="matchlake-"), name)


def test_csv_round_trip_keeps_nulls_commas_and_quotes(spark):
    rows = [(1, 10, None, 3, None, 7, '64%'), (1, 20, 1, None, 2, None, 'a,"b"'),
            (2, 30, 0, 0, 0, 0, None), (2, 40, 2, 1, 1, 1, ""), (3, 50, 1, 1, 1, 1, " 5% ")]
    df = spark.createDataFrame(rows, TEAM_MATCH)
    path = _fresh("csv")
    files.write_csv(df, path, num_files=1)
    data_files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(data_files) == 1
    back = files.read_csv(spark, path, TEAM_MATCH)
    assert sorted(back.collect()) == sorted(df.collect())
    files.write_csv(df, path, num_files=2)  # the sink appends, as a rerun would
    assert files.read_csv(spark, path, TEAM_MATCH).count() == 2 * len(rows)


def test_landed_json_lines_take_a_fraction_of_their_text(spark):
    docs = spark.range(2000).selectExpr("id", "repeat('field', 20) AS text", "'a' AS folder")
    path = _fresh("json")
    files.land_json_lines(docs, path, "folder")
    size = sum(os.path.getsize(os.path.join(at, f)) for at, _, names in os.walk(path) for f in names)
    back = files.read_json_lines(spark, path, docs.drop("folder").schema)
    assert sorted(back.select("id", "text", "folder").collect()) == sorted(docs.collect())
    assert size < docs.selectExpr("sum(length(text))").first()[0] / 4


def test_serving_load_is_idempotent(spark, lake_odd):
    out = _fresh("serve")
    first = serving.run_match_facts(spark, lake_odd, out).count()
    assert serving.run_match_facts(spark, lake_odd, out).count() == 0
    table = spark.read.parquet(f"{out}/match_facts")
    assert table.count() == first == table.select("idfixture").distinct().count()
    teams = serving.run_team_dimension(spark, lake_odd, out).count()
    assert serving.run_team_dimension(spark, lake_odd, out).count() == 0 and teams > 0


def test_load_new_rows_appends_only_unserved_keys(spark, lake_small):
    new = serving.load_new_rows(spark, lake_small)
    later = serving.serve_match_facts(spark, lake_small)
    earlier_keys = later.join(new.select("idfixture"), "idfixture", "left_anti")
    assert new.count() + earlier_keys.count() == later.count()
    assert new.select("idfixture").distinct().count() == new.count()


def test_all_playing_teams_are_loaded_once(spark, lake_odd):
    out = _fresh("teams")
    first = serving.run_complete_teams(spark, lake_odd, out)
    assert first.count() == first.select("idteam").distinct().count() > serving.serve_team_dimension(spark, lake_odd).count()
    assert first.where("length(name) > 45").count() == 0
    assert serving.run_complete_teams(spark, lake_odd, out).count() == 0

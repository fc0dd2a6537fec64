"""Jobs that need the same rows several times compute them once."""

from __future__ import annotations

import tempfile
from functools import cached_property

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from matchlake.plans import modeling
from matchlake.plans.shared import LakeViews
from matchlake.schemas import TEAM_MATCH


@pytest.fixture
def computed(spark, monkeypatch):
    """Counts the rows computed of a lake's derived table, or of ``rows`` put in its place."""

    def of(name, rows=None):
        count, derive = spark.sparkContext.accumulator(0), getattr(LakeViews, name).func

        def counted(batches):
            for batch in batches:
                count.add(batch.num_rows)
                yield batch

        def table(views):
            df = derive(views) if rows is None else rows
            return df.mapInArrow(counted, df.schema)

        counting = cached_property(table)
        counting.__set_name__(LakeViews, name)
        monkeypatch.setattr(LakeViews, name, counting)
        return count

    return of


@pytest.fixture
def team_rows(spark):
    # Made up for the test: goals follow shots on goal.
    return spark.createDataFrame([(i // 2, i % 2, i % 7 // 2, i % 7, i % 9, i % 9 + i % 7, "50%") for i in range(700)], TEAM_MATCH)


@pytest.fixture
def model_path(spark, team_rows) -> str:
    path = f"{tempfile.mkdtemp(prefix='matchlake-')}/model"
    PipelineModel(stages=[SQLTransformer(statement="SELECT *, 1.5D AS xgoals FROM __THIS__")]).write().save(path)
    return path


def test_scoring_computes_its_rows_once(spark, computed, team_rows, model_path):
    count = computed("team_match", team_rows)
    assert modeling.score_team_matches(spark, "made-up-lake", model_path).count() == 700
    assert count.value == 700

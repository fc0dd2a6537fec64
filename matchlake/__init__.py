"""matchlake: a football data lake on Spark.

Landed API documents (weekly and older backfill layouts), scoring-service
output lines, file-arrival events and a team seed go in; typed fixture,
statistics, team-match and match-facts tables, standings, expected-goals
models and data-quality reports come out. Everything is expressed with
DataFrames so Catalyst plans it and the cluster runs it.
"""

from matchlake.session import configure, work_dir
from matchlake.sources.lake import Lake

__all__ = ["Lake", "configure", "work_dir"]

"""Query plans: each public function takes (spark, lake_root) and returns a DataFrame.

They compose the operators over the landed tables of one lake root. Jobs
that write (sinks, served tables, models, streams) take their output folders
from the session's shared checkpoint folder.
"""

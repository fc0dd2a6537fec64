"""Structured Streaming jobs over landed files.

Each job reads landed document files as a file stream with a fixed schema,
keeps its progress in a checkpoint folder, and writes either through an
exactly-once file sink or through ``foreachBatch`` with an idempotent merge,
so a stop and restart neither loses nor repeats rows.
"""

"""Structured Streaming jobs for keyed messages and incrementally updated trip and housing tables.

No job uses a watermark, because late rows must never be dropped. ``queries`` runs the jobs on a
directory of input tables, and ``sql`` defines their expected results in DuckDB SQL for the tests.
"""

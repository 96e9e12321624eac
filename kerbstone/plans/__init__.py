"""Jobs and reports, organized by domain.

In each package, ``queries`` runs them on a directory of input tables, and ``sql`` defines the
expected results in DuckDB SQL as an independent reference implementation for the tests.
"""

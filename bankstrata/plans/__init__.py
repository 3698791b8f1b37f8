"""The bank's batch jobs: loads, merges, KPIs, reports, audits and models.

Each ``<jobs>_sql`` module is a reference implementation of ``<jobs>`` in plain DuckDB SQL. The
tests compare their results; no job runs that SQL.
"""

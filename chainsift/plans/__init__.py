"""Named queries: functions that take ``(spark, data)`` and return a DataFrame.

``data`` is a folder with ``NAME.parquet`` for each source table, or a ``Tables`` object. Queries
that write use a scratch folder, or ``output`` if they accept that argument. Addresses are matched
case-insensitively and returned in lowercase unless a docstring says otherwise.

Each module has a companion ``_sql`` module that computes the same results in plain DuckDB SQL,
without regard for scale. The tests compare each query against this reference SQL.
"""

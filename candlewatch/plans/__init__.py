"""The batch jobs and reports.

Each is a function of a session and the location of its tables, with keyword options, that returns a
DataFrame. The ``*_sql`` modules state the same results in plain DuckDB SQL, for the tests.
"""

"""End-to-end jobs, each called as ``job(spark, source)`` and returning its main table.

``source`` is the folder of input tables. A job that writes results also takes ``output``, which
defaults to a new folder under the session's checkpoint folder. The ``*_sql`` modules provide
reference queries in plain DuckDB SQL, which the tests compare the jobs against.
"""

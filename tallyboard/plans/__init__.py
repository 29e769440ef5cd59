"""Reports on the tracker's tables.

Most come in two forms: a DataFrame transformation that contains the logic, and a named report that
takes ``(spark, location)`` and reads the standard tables from a directory or database. The ``sql``
directory has a DuckDB SQL reference implementation of each exact report, used by the tests.
"""

"""Jobs: each reads the stored tables from a folder and returns a result DataFrame.

A job takes ``(spark, tables_dir)``; where a job has an exact SQL statement
of what it returns, the statement sits beside it as a module constant and
the tests compare both.
"""

"""Named jobs over the stored tables: each reads what it needs from a folder and returns a DataFrame.

Alongside a job, a ``*_SQL`` constant states the same result in plain SQL over the tables
registered under their names; the tests compare the job with it.
"""

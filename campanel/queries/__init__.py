"""Ready-made queries. Each takes a session and the folder that holds the extracts, and returns a DataFrame.

A query that stores something does so in a scratch folder that lasts as long as the application; call the
functions in `campanel.jobs` and `campanel.streaming` to keep their outputs.
"""

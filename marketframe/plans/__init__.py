"""Jobs: each takes a session and a dataset folder and returns a DataFrame.

Jobs whose results are stages (processed bars, featured bars, samples,
models, the tracking table) write them under the session's checkpoint
folder and return what they read back, so every stage is committed before
the next one reads it.
"""

"""Streaming jobs over arriving sample files.

Each job logs every micro-batch's own figures in a Parquet folder partitioned by
batch id and merges them when read, so a late reading still counts and the stream
keeps no state that grows with its keys. Replaying a batch after a
restart overwrites its own partition only, so results are the same as one run.
"""

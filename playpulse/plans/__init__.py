"""Runnable jobs and incremental loads.

``reports`` holds read-only jobs: each takes a SparkSession and a folder of
tables and returns a lazy DataFrame.  ``loads`` holds the jobs that write
tables and move load cursors.
"""

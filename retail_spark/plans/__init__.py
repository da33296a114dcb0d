"""End-to-end jobs.

Each job takes a session and the folder holding the shop tables (one
``<table>.parquet`` per table), runs the operators and returns a DataFrame.
Jobs that produce next versions of tables write them under ``out`` -- by
default a new folder inside the cluster's shared checkpoint folder -- and
return results read back from what was written.
"""

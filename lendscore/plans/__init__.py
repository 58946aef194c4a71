"""End-to-end jobs over a folder of lending tables.

Every job takes a session and the folder that holds the tables (one
``<name>.parquet`` each) and returns a DataFrame; jobs that publish results
also write them under an output folder (by default the session's shared
work folder), partitioned by run date so a rerun replaces that run only.
"""

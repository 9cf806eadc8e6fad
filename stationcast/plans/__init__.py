"""Jobs: compositions of operators over the landed tables.

Each job takes a session and the folder holding the tables and returns a
DataFrame; jobs that must leave tables or files behind write them under the
session's shared folder (``spark.checkpoint.dir``).
"""

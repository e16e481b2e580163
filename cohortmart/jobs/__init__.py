"""Job entry points: each takes a SparkSession and the folder of input tables.

A job reads its inputs from the folder (``<folder>/<table>.parquet``), runs
one piece of the project's data work on Spark, and returns a lazy DataFrame.
Jobs that write keep their tables in a fresh warehouse folder under the
session's checkpoint directory (``spark.checkpoint.dir``), a location every
executor can reach.
"""

"""cohortmart: marketing-campaign analytics on Spark.

The package turns landed advertising-report records into a star schema
(two dimensions, four facts), keeps it current with validated appends,
replaces and upserts, and reports spend, cost per install, cost per payer,
retention and return on ad spend per campaign at cohort days 1, 3, 7 and 14.

Every public function takes and returns Spark DataFrames; input and output
locations are arguments, never constants.
"""

__version__ = "0.1.0"

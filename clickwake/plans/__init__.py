"""Jobs and reports, organized by domain.

A module contains up to three kinds of function: DataFrame transformations, ``run_*`` jobs that
take their inputs and outputs as arguments, and queries that take ``(spark, data_dir)`` and apply
those to the tables in a data directory.
"""

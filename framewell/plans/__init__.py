"""Predefined runs of every job and analysis on a snapshot, as functions of `(spark, snapshot)`.

Plans never modify their snapshot, and any output is written to a new scratch folder. They can
therefore be used to test a job on a copy of a site before running it on the production catalog.
"""

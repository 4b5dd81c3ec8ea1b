"""Batch jobs.

A job is a function of a session and the folder that holds the input tables. It returns its result
as a DataFrame. Jobs that store results also take an ``output`` folder, which defaults to a new
one in the cluster's shared folder.
"""

"""Batch jobs and reports.

A *job* takes its inputs, an output folder and its parameters, writes its outputs, and returns the
main one as it was written. A *query* takes only a session and the folder of the input tables: it
is either a report, or a job run with its defaults into scratch space.
"""

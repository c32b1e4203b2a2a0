"""Entry points that run each job and report on a folder of exported tables: ``query(spark, folder)``.

The folder is never modified. Queries that write data work on a temporary copy in the session's
shared scratch space, so they serve as a safe dry run of the job.
"""

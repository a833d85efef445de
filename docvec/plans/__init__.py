"""Batch jobs that read tables, apply operators and commit the results.

Every job is called as ``job(spark, source, target=None, settings=EXAMPLE, **options)``.
`source` is a read-only directory of input tables. `target` is the warehouse the job commits to;
once a table is committed there, it is read from `target` instead of `source`. Without a target,
the job is a dry run that commits to scratch storage.
"""

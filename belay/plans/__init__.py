"""The jobs, grouped by subject.

Every public job has the shape ``job(spark, base, **params) -> DataFrame``
where ``base`` is the folder holding the landed tables.  The heavy lifting
lives in DataFrame-to-DataFrame functions beside each job, so the same logic
runs over any source of the same shape.
"""

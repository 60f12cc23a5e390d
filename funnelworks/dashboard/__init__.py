"""Dashboard metric blocks, data quality checks and the publishing job.

Every DataFrame in this package has a ``segment`` column that identifies its dashboard, so the same
query plan scales from one dashboard to millions.
"""

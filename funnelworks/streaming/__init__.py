"""Incremental versions of the reports, built on Structured Streaming.

These reports accept arbitrarily late data, so no watermark could bound a state store. Job state is
persisted in Parquet tables on shared storage instead, where it can grow with the data and other
jobs can read it. The state does not depend on the launch's ``as_of``, which can therefore advance
between runs.
"""

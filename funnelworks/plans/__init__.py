"""Report definitions, written as functions that take DataFrames and return a DataFrame.

Reports that accept ``by`` group their results by those columns, such as the segment.
:mod:`funnelworks.plans.queries` runs each report on a directory of source tables.
"""

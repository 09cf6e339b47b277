"""DataFrame operators of the sales, reconciliation and machine-rate reports.

Each operator is a pure function from DataFrames to a lazy DataFrame, so the
operators compose with ``DataFrame.transform`` and Catalyst optimises the
whole chain at once.
"""

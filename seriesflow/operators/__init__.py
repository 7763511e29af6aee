"""DataFrame -> DataFrame operators over keyed time series.

Every per-series operator takes ``keys`` (the series key columns) and ``ts``
(the order column) and expresses its work as windows partitioned by the keys,
so one exchange on the keys serves a whole chain of operators.  A window
partition holds one series; series here are daily, so a partition is bounded
by the number of days in the data, and scale comes from the number of series.
"""

"""Trip reports. Each takes a DataFrame read from the source, a lake or the registered table.

Days and hours are derived from `start_time` in UTC, and strings are compared exactly. Rankings break ties on
their grouping columns, ascending with nulls last.
"""

"""Readers and writers: the input tables, the day-partitioned hit store,
relational sinks over JDBC and the click-log stream."""

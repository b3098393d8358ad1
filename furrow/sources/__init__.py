"""Sources and sinks: tables, topics, polling cursors and load generators."""

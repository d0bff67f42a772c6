"""Sources and sinks: declared-schema table reads, INSERT-text dumps, clustered writes."""

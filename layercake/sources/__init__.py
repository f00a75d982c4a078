"""Sources and sinks: landing tables, raw API envelopes, workbooks, HTTP, layer tables, JDBC."""

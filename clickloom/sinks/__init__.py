"""Sinks for click records: text files, message topics, JDBC, search documents,
key-value upserts and user-supplied writers."""

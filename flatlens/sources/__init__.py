"""Readers and writers: project tables, landed records, versioned tables, JDBC."""

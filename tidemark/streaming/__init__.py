"""Structured Streaming forms: stateful processors, exactly-once sinks and jobs."""

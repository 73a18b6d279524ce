"""Readers and writers for log files, the topic, hot and cold tiers, and stream-maintained tables."""

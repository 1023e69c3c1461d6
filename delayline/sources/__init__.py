"""Readers and writers: topics, payloads, timetable files and partitioned tables."""

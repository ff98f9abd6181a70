"""Readers and writers for delivered data and the job's tables."""

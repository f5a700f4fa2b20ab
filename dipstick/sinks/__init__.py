"""Fault-tolerant writers whose output survives an interrupted run."""

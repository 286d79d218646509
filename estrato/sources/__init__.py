"""Readers and writers: source tables, dated snapshots and landed event logs."""

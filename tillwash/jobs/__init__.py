"""Batch jobs that combine operators with sources and sinks to write output."""

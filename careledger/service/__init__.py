"""Analyses of the consultation desk: resolution times, queues and dashboard extracts."""

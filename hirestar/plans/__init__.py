"""Runs over stored tables: the warehouse layout, the daily pipeline and the
jobs that read a folder of input tables."""

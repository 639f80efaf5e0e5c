"""Readers and writers for input tables, source files, the attempt log and the lakehouse layers."""

"""Readers and writers for the tables and folders of an experiment."""

"""Readers and writers: input tables, text files and scratch tables."""

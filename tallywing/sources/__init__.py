"""Readers and writers for the survey data's input and output formats."""

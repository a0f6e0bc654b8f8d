"""Listening reports. They take facts or events as DataFrames, whether stored or derived."""

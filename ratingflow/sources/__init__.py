"""Readers and writers: table folders, the message topic, the ratings export,
window and alert output, and saved factor models."""

"""Readers and writers: recording files, EDF study files, feature sinks."""

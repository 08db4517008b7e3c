"""Data profiling reports for the raw listings before cleaning."""

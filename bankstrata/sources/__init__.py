"""Readers and writers for bronze files, the bronze archive, checkpoints and tables."""

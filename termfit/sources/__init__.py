"""Readers and writers for text files, score files, CSV examples, coefficients and stored tables."""

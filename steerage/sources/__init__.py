"""Readers and writers for manifests, delivered CSV lines and prediction files."""

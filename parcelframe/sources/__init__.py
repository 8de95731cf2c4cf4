"""Readers and writers for the sales file, its monthly feed and the class lookup."""

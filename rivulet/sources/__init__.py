"""Readers and writers at the edges of the jobs; the operators never do I/O."""

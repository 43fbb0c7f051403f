"""End-to-end batch jobs and the named queries built from the operators."""

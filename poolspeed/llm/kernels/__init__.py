"""Array kernels that a task applies to one bounded batch of rows at a time."""

"""NumPy routines that the corpus operators run inside tasks, on one Arrow batch or bounded group at a time."""

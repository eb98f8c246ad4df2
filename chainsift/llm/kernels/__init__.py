"""The NumPy routines that tasks apply to their share of the texts, a chunk at a time."""

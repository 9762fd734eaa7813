"""Composed jobs over a landed folder: the cycle, the replay, and the derived frames they share."""

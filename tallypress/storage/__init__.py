"""Storage layer: release files, stored tables, the input archive and scratch space."""

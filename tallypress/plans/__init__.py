"""End-to-end batch jobs, from input tables to stored outputs."""

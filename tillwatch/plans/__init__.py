"""End-to-end batch jobs: each reads from a workspace, composes operators and writes its results."""

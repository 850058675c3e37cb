"""Composed jobs: storage of layers, the four pipeline stages and the run."""

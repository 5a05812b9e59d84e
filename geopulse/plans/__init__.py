"""Composed jobs: the event pipeline, its data products and published documents."""

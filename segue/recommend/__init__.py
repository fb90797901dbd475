"""The nearest-neighbour model and recommendation generation."""

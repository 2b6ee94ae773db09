"""Approximate queries backed by data sketches."""

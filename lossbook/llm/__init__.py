"""Text corpus preprocessing for language model training.

This package builds on the library's runtime and generic operators. Nothing else in the library
depends on it, so it can be excluded from a deployment along with its extra dependencies.
"""

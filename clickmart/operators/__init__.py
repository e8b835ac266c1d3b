"""Lazy DataFrame operators: refinement, dimensions, facts, features and reports."""

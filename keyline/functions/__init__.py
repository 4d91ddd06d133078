"""Column expressions used by the operators and jobs."""

from keyline.functions.text import first_letter, words

__all__ = ["words", "first_letter"]

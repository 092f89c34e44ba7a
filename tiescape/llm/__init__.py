"""Text corpus preprocessing for language model training. Nothing else in Tiescape depends on it."""

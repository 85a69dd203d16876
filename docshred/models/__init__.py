"""Count-based models that are fitted, saved and applied as tables."""

"""Models trained on historical farm records and evaluated on later ones."""

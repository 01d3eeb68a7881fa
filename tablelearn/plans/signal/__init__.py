"""Signal versus background classification of detector events with 28 features each."""

"""Models trained on the change logs. Model size is bounded regardless of the training data."""

"""Models trained on the feeds. Training saves each model to a directory, and scoring loads it from there."""

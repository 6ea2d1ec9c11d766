"""Models trained on the stored articles and scores."""

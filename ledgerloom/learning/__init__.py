"""Machine learning models trained on movements and manually labelled data."""

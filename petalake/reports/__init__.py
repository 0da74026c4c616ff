"""Reports on features, predictions and model quality."""

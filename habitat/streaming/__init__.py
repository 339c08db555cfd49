"""Continuous versions of the classifier, the discovery windows and the feed summary."""

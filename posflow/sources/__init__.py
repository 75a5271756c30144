"""Feed readers and the landing-folder layout."""

"""Sources: stored layers and the landing area of raw CSV drops."""

"""Domain-independent transformations that stay parallel under key skew."""

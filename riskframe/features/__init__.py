"""Credit-risk features: one feature block per source, joined into a feature matrix."""

"""The fraud classifier: examples, training, scoring and evaluation."""

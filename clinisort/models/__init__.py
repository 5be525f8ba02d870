"""Classifier vocabularies and weights, training and inference on Spark, and model persistence."""

"""Spark ML models. Training saves each model to a directory, and scoring always loads the saved model."""

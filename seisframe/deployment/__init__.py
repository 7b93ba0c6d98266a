"""Spark ML pipelines that bundle models with their preprocessing for batch and streaming inference."""

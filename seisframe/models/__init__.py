"""Training, storing and applying the regression models.

A model is stored as a small Parquet table. Trained and previously stored models share these
formats, so either can be scored in batch or on a stream, evaluated or adapted.
"""

"""Batch operators over the pipeline's tables; each is a DataFrame -> DataFrame transform."""

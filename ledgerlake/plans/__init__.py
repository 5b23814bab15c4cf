"""Declarative plans of the lake's layers and reports (DataFrame in, DataFrame out)."""

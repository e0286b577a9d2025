"""Warehouse models: staging views, intermediate views and mart tables."""

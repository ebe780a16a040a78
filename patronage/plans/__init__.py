"""Runnable jobs over a data folder, bundles of related results, and the full pipeline."""

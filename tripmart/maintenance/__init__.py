"""Audit and repair jobs for data quality and file layout issues left in a lake by earlier loads.

The jobs take the bucket listing (`objects`) and the stored rows with the `object_id` of their file
(`object_rows`); see `tripmart.sources.listing`. Repairs write to a new location and never modify the original lake.
"""

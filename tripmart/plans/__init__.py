"""Jobs that combine sources and operators to load the lake and keep its catalog table in sync."""

"""Graph algorithms on the station network.

Trips are scanned once and aggregated to one edge per station pair. The algorithms then run iterative joins and
aggregations on those edges, checkpointing their state to the shared directory every few iterations.
"""

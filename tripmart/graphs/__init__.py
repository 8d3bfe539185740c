"""Graph algorithms on the zone-to-zone trip network.

Each job scans the fact table once to aggregate it by route, then runs iterative joins on the routes. Intermediate
results are checkpointed to shared storage every few iterations to truncate lineage and survive executor loss.
"""

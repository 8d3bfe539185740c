"""Models trained on the fact table.

They are fitted on aggregates per cell, such as zone and hour, rather than on individual trips. Aggregation takes a
single scan of the fact table, and the cost of fitting does not grow with its row count.
"""

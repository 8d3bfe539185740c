"""Text corpus preprocessing for language model training: filtering, deduplication, packing and sharding.

Every operator takes and returns DataFrames and selects only the columns it needs, so extra input columns never
collide with its own. ``queries`` applies the operators to a directory of tables.
"""

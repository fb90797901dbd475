"""Song graph algorithms: clusters, communities, hubs, reachability and co-listening rules.

Each iteration is linear in its input, pre-aggregates messages to hub nodes before the shuffle, and
materializes its result to truncate the lineage.
"""

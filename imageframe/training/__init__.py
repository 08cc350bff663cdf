"""Data-parallel optimisation: tasks process their partitions and Spark aggregates the results."""

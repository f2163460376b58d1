"""zonescore: location analytics on Spark.

Ingests nested place-search responses, bins places into hexagonal cells,
deduplicates repeated sightings, smooths ratings and delivery shares with
Bayesian averages and combines quality, popularity, density and delivery
into a 0-100 competitiveness score per zone.  Every operator is a
``DataFrame -> DataFrame`` function built from native Spark expressions;
``zonescore.jobs`` binds them to stored tables.
"""

__all__ = ["jobs"]

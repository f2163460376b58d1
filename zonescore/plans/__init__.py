"""Plans: the marts, reports, ingest, search, area and history jobs as
compositions of operators."""

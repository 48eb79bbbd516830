"""Investigation queries, run in batch over tables of requests or across all communities."""

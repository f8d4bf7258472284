"""ratingflow: movie-rating analytics on Spark.

Batch and streaming DataFrame operators for a rating recommender: decoding
rating events from a message topic, cleaning a ratings export, sliding-window
trend statistics, per-batch alert rules, factor-model scoring and top-k
recommendations, ALS training and the reports a dashboard reads.

Every operator takes and returns DataFrames. Only two things reach the
Spark driver: single numbers that steer a job (a held-out error, a row count
checked before a broadcast) and the item catalogue for scoring, in blocks of
a checked, bounded size. ``ratingflow.plans`` holds named queries over a
folder of tables; ``ratingflow.jobs`` runs the jobs from the command line.
"""

__all__ = ["functions", "jobs", "operators", "plans", "schemas", "session", "sources", "streaming"]

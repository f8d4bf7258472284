"""Command-line entry points for the jobs.

    python -m ratingflow.jobs train --ratings ratings.csv --model /shared/model --preview /shared/preview
    python -m ratingflow.jobs ingest --servers broker:9092 --out /shared/interactions
    python -m ratingflow.jobs windows --servers broker:9092 --out /shared/windows
    python -m ratingflow.jobs recommend --servers broker:9092 --model /shared/model --out /shared/recs
    python -m ratingflow.jobs alerts --servers broker:9092 --out /shared/alerts
    python -m ratingflow.jobs dashboard --windows /shared/windows --alerts /shared/alerts/alert_log --out /shared/panels

Streams read Kafka by default; ``--replay FOLDER`` reads stored records
(Parquet with the topic's columns) instead, to the end. Every streaming job
keeps its checkpoints under its output folder and resumes from them.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ratingflow.session import build_session

PROCESSING_TRIGGER = {"processingTime": "10 seconds"}


def _records(spark: SparkSession, args):
    from ratingflow.sources.records import read_interaction_stream, stored_records_stream

    if args.replay:
        return stored_records_stream(spark, args.replay, "*.parquet")
    return read_interaction_stream(spark, servers=args.servers, topic=args.topic, starting_offsets=args.starting_offsets)


def _trigger(args):
    return {"availableNow": True} if args.replay else PROCESSING_TRIGGER


def _merge_copies(args) -> bool:
    """Stored replays may hold copies of a record; Kafka delivers each offset once."""
    return bool(args.replay)


def train(spark: SparkSession, args) -> None:
    from ratingflow.operators.training import train_recommender
    from ratingflow.sources.ratings import read_ratings_csv

    summary = train_recommender(read_ratings_csv(spark, args.ratings), args.model, args.preview)
    summary.show(truncate=False)


def ingest(spark: SparkSession, args) -> None:
    from ratingflow.streaming.ingest import start_ingest

    out = args.out.rstrip("/")
    start_ingest(_records(spark, args), f"{out}/table", f"{out}/_checkpoint", _trigger(args),
                 merge_copies=_merge_copies(args)).awaitTermination()


def windows(spark: SparkSession, args) -> None:
    from ratingflow.streaming.window_job import WindowOutputs, start_window_analytics

    queries = start_window_analytics(_records(spark, args), WindowOutputs(args.out), _trigger(args),
                                     merge_copies=_merge_copies(args))
    if args.replay:
        for q in queries:
            q.awaitTermination()
    else:
        spark.streams.awaitAnyTermination()


def recommend(spark: SparkSession, args) -> None:
    from ratingflow.sources.factors import load_model, model_factors
    from ratingflow.streaming.recommendation_job import RecommendationOutputs, start_recommendations

    users, items = model_factors(load_model(args.model))
    query, scorer = start_recommendations(_records(spark, args), users, items, RecommendationOutputs(args.out),
                                          _trigger(args), merge_copies=_merge_copies(args))
    try:
        query.awaitTermination()
    finally:
        scorer.release()


def alerts(spark: SparkSession, args) -> None:
    from ratingflow.streaming.alert_job import start_alerts

    out = args.out.rstrip("/")
    start_alerts(_records(spark, args), f"{out}/alert_log", f"{out}/alerts", f"{out}/_checkpoint", _trigger(args),
                 merge_copies=_merge_copies(args)).awaitTermination()


def dashboard(spark: SparkSession, args) -> None:
    from ratingflow.operators import reports
    from ratingflow.plans.reports import write_panels
    from ratingflow.sources.outputs import read_alert_log_lines, read_output_lines

    root = args.windows.rstrip("/")
    lines = read_output_lines(spark, f"{root}/trending", "trending").unionByName(
        read_output_lines(spark, f"{root}/user_activity", "user_activity")
    )
    panels = reports.dashboard_panels(lines, read_alert_log_lines(spark, args.alerts))
    write_panels(panels, args.out.rstrip("/"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ratingflow.jobs")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("train")
    p.add_argument("--ratings", required=True)
    p.add_argument("--model", required=True)
    p.add_argument("--preview", required=True)

    for name in ("ingest", "windows", "recommend", "alerts"):
        p = sub.add_parser(name)
        p.add_argument("--servers", default="localhost:9092")
        p.add_argument("--topic", default="user-interactions")
        p.add_argument("--starting-offsets", default="latest")
        p.add_argument("--replay", default=None)
        p.add_argument("--out", required=True)
        if name == "recommend":
            p.add_argument("--model", required=True)

    p = sub.add_parser("dashboard")
    p.add_argument("--windows", required=True)
    p.add_argument("--alerts", required=True)
    p.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"ratingflow-{args.job}")
    jobs = {"train": train, "ingest": ingest, "windows": windows, "recommend": recommend, "alerts": alerts,
            "dashboard": dashboard}
    jobs[args.job](spark, args)


if __name__ == "__main__":
    main()

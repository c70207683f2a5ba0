"""Command-line jobs for the four drawing questions and PageRank, run with ``spark-submit`` or ``python -m``.

    python -m sketchrank.jobs recognition-counts <input.ndjson> <output> <word> [--numbers-only]
    python -m sketchrank.jobs country-counts <input.ndjson> <output> <word> <distance> [--clean]
    python -m sketchrank.jobs avg-strokes <word> <shapes.csv> <stats.csv>
    python -m sketchrank.jobs unrecognized-by-country <word> <max_strokes> <shapes.csv> <stats.csv>
    python -m sketchrank.jobs pagerank <edges> <output> [--tol 0.5] [--max-iter 100] [--resume]

Output folders are refused when they already exist, except by ``--resume``, which continues there. The CSV jobs print their lines to
standard output.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from sketchrank.functions.numeric import fixed5
from sketchrank.operators.graph import parse_link_lines
from sketchrank.plans import drawing_jobs
from sketchrank.plans.pagerank import pagerank, pagerank_resume
from sketchrank.sources import count_report, read_drawings, read_edge_lines, read_header_csv, write_counts
from sketchrank.sources.ranks import read_saved_steps


def recognition_counts_job(spark: SparkSession, input_path: str, output_path: str, word: str, labels: bool = True) -> None:
    """Write ``outcome<TAB>n`` lines for a word's clean drawings, in outcome order (``n`` alone without ``labels``)."""
    counts = drawing_jobs.recognition_counts(read_drawings(spark, input_path), word)
    write_counts(counts, "outcome", output_path, keys=labels)


def country_counts_job(spark: SparkSession, input_path: str, output_path: str, word: str, distance: float, clean: bool = False) -> None:
    """Write ``countrycode<TAB>n`` lines for drawings starting beyond ``distance``."""
    counts = drawing_jobs.country_counts_by_distance(read_drawings(spark, input_path), word, distance, clean)
    write_counts(counts, "countrycode", output_path)


def avg_strokes_job(spark: SparkSession, word: str, stats_path: str) -> list[str]:
    """Both mean stroke counts with five decimals, recognized first."""
    means = drawing_jobs.avg_strokes_by_recognition(read_header_csv(spark, stats_path), word)
    return [r.t for r in means.select(fixed5("avg_strokes").alias("t")).collect()]


def unrecognized_by_country_job(spark: SparkSession, word: str, max_strokes: float, shapes_path: str, stats_path: str) -> list[str]:
    """``countrycode,n`` lines in key order, or ``0``."""
    counts = drawing_jobs.unrecognized_by_country(
        read_header_csv(spark, shapes_path), read_header_csv(spark, stats_path), word, max_strokes
    )
    return [r.line for r in count_report(counts).orderBy("position").collect()]


def pagerank_job(spark: SparkSession, edges_path: str, output_path: str, tol: float = 0.5, max_iter: int = 100,
                 resume: bool = False) -> bool:
    """Iterate to convergence, writing each step's ``page,rank`` lines under ``output/step=<n>``.

    With ``resume``, go on from the newest step that an earlier run wrote there, up to step ``max_iter``.
    """
    edges = parse_link_lines(read_edge_lines(spark, edges_path))
    if resume:
        saved = read_saved_steps(spark, output_path)
        return pagerank_resume(edges, saved, tol=tol, max_step=max_iter, ranks_output=output_path).converged
    return pagerank(edges, tol=tol, max_iter=max_iter, ranks_output=output_path).converged


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="sketchrank.jobs")
    sub = ap.add_subparsers(dest="job", required=True)
    p = sub.add_parser("recognition-counts")
    p.add_argument("input"); p.add_argument("output"); p.add_argument("word")
    p.add_argument("--numbers-only", action="store_true")
    p = sub.add_parser("country-counts")
    p.add_argument("input"); p.add_argument("output"); p.add_argument("word"); p.add_argument("distance", type=float)
    p.add_argument("--clean", action="store_true")
    p = sub.add_parser("avg-strokes")
    p.add_argument("word"); p.add_argument("shapes"); p.add_argument("stats")
    p = sub.add_parser("unrecognized-by-country")
    p.add_argument("word"); p.add_argument("max_strokes", type=float); p.add_argument("shapes"); p.add_argument("stats")
    p = sub.add_parser("pagerank")
    p.add_argument("edges"); p.add_argument("output")
    p.add_argument("--tol", type=float, default=0.5); p.add_argument("--max-iter", type=int, default=100)
    p.add_argument("--resume", action="store_true")
    args = ap.parse_args(argv)

    spark = SparkSession.builder.appName(f"sketchrank-{args.job}").getOrCreate()
    try:
        if args.job == "recognition-counts":
            recognition_counts_job(spark, args.input, args.output, args.word, not args.numbers_only)
        elif args.job == "country-counts":
            country_counts_job(spark, args.input, args.output, args.word, args.distance, args.clean)
        elif args.job == "avg-strokes":
            print("\n".join(avg_strokes_job(spark, args.word, args.stats)))
        elif args.job == "unrecognized-by-country":
            print("\n".join(unrecognized_by_country_job(spark, args.word, args.max_strokes, args.shapes, args.stats)))
        elif args.job == "pagerank":
            if not pagerank_job(spark, args.edges, args.output, args.tol, args.max_iter, args.resume):
                print("pagerank: step limit reached before convergence", file=sys.stderr)
                return 2
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())


__all__ = ["avg_strokes_job", "country_counts_job", "main", "pagerank_job",
           "recognition_counts_job", "unrecognized_by_country_job"]

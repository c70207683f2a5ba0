"""Command-line jobs from files to outputs."""

import os
import subprocess
import sys

from sketchrank import jobs
from tests.fixtures import DRAWINGS_NDJSON, EDGES_TEXT, SHAPES_CSV, STATS_CSV, write_text


def read_part(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return "".join(open(os.path.join(folder, p)).read() for p in parts)


def test_drawing_jobs_write_tab_lines(spark, workdir):
    src = write_text(workdir, "d.ndjson", DRAWINGS_NDJSON)
    jobs.recognition_counts_job(spark, src, os.path.join(workdir, "rc"), "kite")
    assert read_part(os.path.join(workdir, "rc")) == "Recognized\t3\nnotRecognized\t2\n"
    jobs.recognition_counts_job(spark, src, os.path.join(workdir, "numbers"), "kite", labels=False)
    assert read_part(os.path.join(workdir, "numbers")) == "3\n2\n"
    jobs.country_counts_job(spark, src, os.path.join(workdir, "cc"), "kite", 100)
    assert read_part(os.path.join(workdir, "cc")) == "DE\t2\nFR\t1\nU5\t1\nUS\t2\n"


def test_csv_jobs_print_lines(spark, workdir):
    shapes = write_text(workdir, "shapes.csv", SHAPES_CSV)
    stats = write_text(workdir, "stats.csv", STATS_CSV)
    assert jobs.avg_strokes_job(spark, "kite", stats) == ["5.50000", "6.16667"]
    assert jobs.unrecognized_by_country_job(spark, "kite", 10, shapes, stats) == ["DE,1", "FR,2", "US,1"]
    assert jobs.unrecognized_by_country_job(spark, "kite", 1, shapes, stats) == ["0"]


def test_pagerank_job_writes_every_step(spark, workdir):
    out = os.path.join(workdir, "ranks")
    assert jobs.pagerank_job(spark, write_text(workdir, "e.txt", EDGES_TEXT), out)
    assert sorted(os.listdir(out)) == ["step=1", "step=2", "step=3"]
    assert sorted(read_part(os.path.join(out, "step=3")).split()) == ["a,0.99798", "b,0.50123", "c,1.58812", "d,0.15000"]


def test_stopped_pagerank_job_resumes_from_its_output(spark, workdir):
    out, edges = os.path.join(workdir, "ranks"), write_text(workdir, "e.txt", EDGES_TEXT)
    assert not jobs.pagerank_job(spark, edges, out, max_iter=1)
    os.makedirs(os.path.join(out, "step=2", "_temporary"))  # made up: what a step leaves that failed halfway
    assert jobs.pagerank_job(spark, edges, out, resume=True)
    assert sorted(os.listdir(out)) == ["step=1", "step=2", "step=3"]
    assert sorted(read_part(os.path.join(out, "step=3")).split()) == ["a,0.99798", "b,0.50123", "c,1.58812", "d,0.15000"]


def test_command_line_help_runs():
    done = subprocess.run([sys.executable, "-m", "sketchrank.jobs", "--help"], capture_output=True, text=True,
                          cwd=os.path.dirname(os.path.dirname(__file__)))
    assert done.returncode == 0 and "recognition-counts" in done.stdout

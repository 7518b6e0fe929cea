"""Resumable pipeline that runs the inverted index, frequency sort and TF-IDF jobs."""

from collections.abc import Callable
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.text import run_frequency_sort, write_inverted_index, write_tf_idf
from tallymill.operators.words import corpus_size
from tallymill.sources import files
from tallymill.sources.corpus import CorpusDirectory
from tallymill.sources.scratch import scratch_scope


class JobOutcome(NamedTuple):
    """A completed job's output path, and whether the output was reused from an earlier run."""

    job: str
    output: str
    reused: bool


class JobFailedError(RuntimeError):
    """Raised when a job fails. Earlier outputs are preserved and later jobs are not started."""


def write_text_jobs(
    corpus: DataFrame, listing: DataFrame, output: str, stop_after: str | None = None
) -> list[JobOutcome]:
    """Run ``inverted_index``, ``frequency_sort`` and ``tf_idf``, skipping completed jobs.

    Each job writes to ``<output>/<job>``. Partial output from an interrupted run is left untouched,
    and the job writes to ``<job>-attempt-2`` and so on. The returned outcomes give the paths used.
    """
    spark = corpus.sparkSession
    outcomes: dict[str, JobOutcome] = {}
    jobs: dict[str, Callable[[str], object]] = {
        "inverted_index": lambda path: write_inverted_index(corpus, path),
        "frequency_sort": lambda path: run_frequency_sort(
            spark, outcomes["inverted_index"].output, path
        ),
        "tf_idf": lambda path: write_tf_idf(corpus, corpus_size(listing), path),
    }
    if stop_after is not None and stop_after not in jobs:
        raise ValueError(
            f"No job is called {stop_after!r}; choose from {', '.join(jobs)}"
        )

    for job, run_job in jobs.items():
        output_dir = _resolve_output_dir(spark, f"{output}/{job}")
        reused = files.is_write_complete(spark, output_dir)
        if not reused:
            try:
                with scratch_scope():
                    run_job(output_dir)
            except Exception as error:
                raise JobFailedError(
                    f"The {job} job failed while writing {output_dir}"
                ) from error
        outcomes[job] = JobOutcome(job, output_dir, reused)
        if job == stop_after:
            break
    return list(outcomes.values())


def _resolve_output_dir(spark: SparkSession, first_choice: str) -> str:
    candidates = (
        first_choice if n == 1 else f"{first_choice}-attempt-{n}" for n in count(1)
    )
    return next(
        p
        for p in candidates
        if files.is_write_complete(spark, p) or not files.exists(spark, p)
    )


def run_text_jobs(
    spark: SparkSession, corpus_dir: str, output: str, stop_after: str | None = None
) -> list[JobOutcome]:
    """Run the index, sort and TF-IDF jobs on a directory, skipping completed jobs."""
    directory = CorpusDirectory(spark, corpus_dir)
    return write_text_jobs(directory.lines(), directory.listing(), output, stop_after)

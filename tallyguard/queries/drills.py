"""Recovery drills: inject a failure into a job, restart it, and report the result of each attempt.

They verify that a restart neither loses nor duplicates data on a given cluster and file system.
"""

from collections.abc import Sequence
from dataclasses import replace
from typing import NoReturn

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.medallion import StageFailed, run_medallion
from tallyguard.queries.bank import Bank
from tallyguard.runtime.session import create_literal_df
from tallyguard.sources.archive import restore_landing_files
from tallyguard.sources.feeds import SOURCES, TRANSACTIONS, Source
from tallyguard.streaming.ingest import ingest_job
from tallyguard.streaming.jobs import StreamJob


class DrillOutage(RuntimeError):
    """The failure injected by a recovery drill."""


def bronze_ingest_restart(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-04-05"
) -> DataFrame:
    """Ingest the transaction files in three runs sharing a checkpoint, counting rows after each.

    The first run ingests the files landed before ``cutoff``. The second ingests the rest, fails
    between writing a batch and committing it, and is restarted. The third finds no new files.
    """
    bank = Bank(spark, data_dir)
    lake = bank.lakehouse()
    job = ingest_job(lake, TRANSACTIONS)
    run_stats = []

    def run_and_record_counts() -> None:
        job.catch_up()
        total_rows, total_rescued = (
            job.output.read().agg(F.count("*"), F.count("rescued")).first()
        )
        rows_added = total_rows - sum(prior_added for _, prior_added, _, _ in run_stats)
        run_stats.append((len(run_stats) + 1, rows_added, total_rows, total_rescued))

    restore_landing_files(lake, bank.before(cutoff), [TRANSACTIONS])
    run_and_record_counts()
    restore_landing_files(lake, bank.since(cutoff), [TRANSACTIONS])
    fail_before_commit(job)
    run_and_record_counts()
    run_and_record_counts()
    schema = {
        "run": "int",
        "rows_added": "long",
        "total_rows": "long",
        "total_rescued": "long",
    }
    return create_literal_df(spark, schema, run_stats)


def medallion_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the medallion pipeline twice on the same lakehouse and report each stage's status.

    In the first attempt silver fails with only one table written, so gold is skipped. The second
    finds no new files and completes the remaining layers.
    """
    bank = Bank(spark, data_dir)
    lake = bank.lakehouse()
    restore_landing_files(lake, bank, SOURCES)
    report_rows = []
    for attempt, sources in enumerate(
        [with_broken_cleaning(SOURCES), SOURCES], start=1
    ):
        try:
            outcomes = run_medallion(lake, sources)
        except StageFailed as exc:
            if not isinstance(exc.__cause__, DrillOutage):
                raise
            outcomes = exc.outcomes
        report_rows += [(attempt, *outcome) for outcome in outcomes]
    schema = {
        "attempt": "int",
        "stage": "string",
        "status": "string",
        "rows_written": "long",
    }
    return create_literal_df(spark, schema, report_rows)


def with_broken_cleaning(sources: Sequence[Source]) -> list[Source]:
    """Return the sources with a failing silver cleaning step injected into all but the first."""
    first_source, *other_sources = sources
    return [
        first_source,
        *[replace(source, cleaning=_fail) for source in other_sources],
    ]


def fail_before_commit(job: StreamJob) -> None:
    """Write a streaming job's next micro-batch, if any, then fail before the checkpoint commit."""

    def write_then_fail(batch_df: DataFrame, batch_id: int) -> None:
        job.write_batch(batch_df, batch_id)
        _fail()

    try:
        replace(job, write_batch=write_then_fail).catch_up()
    except StreamingQueryException as exc:
        if DrillOutage.__name__ not in str(exc):
            raise


def _fail() -> NoReturn:
    raise DrillOutage("this failure is part of a recovery drill")

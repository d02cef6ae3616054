"""Test that the alert feed avoids recomputation and skips days that cannot raise an alert.

All test data is synthetic.
"""

import pytest

from tallyguard.ml.examples import LABEL_COLUMN
from tallyguard.queries.bank import Bank
from tallyguard.sources.extract import LOGINS, RULES
from tallyguard.sources.feeds import TRANSACTIONS
from tallyguard.sources.replay import Replay
from tallyguard.streaming import risk_feed
from tests.support import make_dataframe
from tests.test_scale import count_read_and_shuffled_rows


def test_micro_batch_reads_each_input_row_once(lake, extracts):
    bank = Bank(lake.spark, extracts["odd"])
    feed = risk_feed.RiskFeed(lake)
    history_df = bank.transactions(*risk_feed.EVALUATED_COLUMNS, LABEL_COLUMN).limit(0)
    feed.refresh(history_df, bank.account_details(), bank.table(RULES))
    replay = Replay(bank, TRANSACTIONS.raw_table)
    replay.release()
    query = feed.job(replay.stream, Replay(bank, LOGINS).stream).start(
        availableNow=True
    )
    query.awaitTermination()
    rows_read = sum(progress.numInputRows for progress in query.recentProgress)
    assert rows_read == bank.bronze(TRANSACTIONS).count()


def test_running_counts_are_computed_only_for_days_above_threshold(lake):
    limits_df = make_dataframe(
        lake.spark, customer_id=["busy", "quiet"], threshold=[20_000.0, 2.5]
    )
    lake.live("customer_day_limits").overwrite(limits_df)
    events_df = lake.spark.range(10_000, numPartitions=2).selectExpr(
        "'frequency_spike' AS signal",
        "if(id < 6, 'quiet', 'busy') AS customer_id",
        "timestamp_ntz'2024-01-01' AS day",
        "string(id DIV 2) AS id",
        "timestampadd(SECOND, id, timestamp_ntz'2024-01-01') AS arrived_at",
    )
    alerts_df = risk_feed._Knowledge(lake).day_alerts(events_df, events_df)
    assert count_read_and_shuffled_rows(lake.spark, alerts_df.collect)[1] < 100
    actual = [
        (row.customer_id, row.observed, row.arrived_at.second)
        for row in alerts_df.collect()
    ]
    assert actual == [("quiet", 3, 4)]


def test_edition_is_not_published_when_concurrent_task_fails(lake, extracts):
    def fail():
        raise InterruptedError

    bank = Bank(lake.spark, extracts["empty"])
    history_df = bank.transactions(*risk_feed.EVALUATED_COLUMNS, LABEL_COLUMN)
    with pytest.raises(InterruptedError):
        risk_feed.RiskFeed(lake).refresh(
            history_df, bank.account_details(), bank.table(RULES), fail
        )
    assert not lake.live("risk_editions").exists()

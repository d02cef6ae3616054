"""Running baselines are split across partitions only for the accounts that need it."""

from datetime import datetime
from unittest.mock import patch

from tallyguard.operators.ordered import with_sums_before
from tallyguard.queries.catalog import build_reference_sql
from tallyguard.queries.streams import stream_running_anomalies
from tallyguard.streaming import running_alerts
from tests.extracts import write_extract
from tests.support import assert_same_rows, run_duckdb_sql


def test_only_long_or_multi_band_series_use_partitioned_sums(spark, tmp_path):
    """Use three synthetic accounts, each ending with a large outlier."""
    amounts_by_account = {
        "short": [10, 12] * 3 + [900],
        "long": [10, 12] * 10 + [900],
        "vast": [10, 12] * 3 + [200_000_000_000],
    }
    raw_rows = [
        (
            f"{account_id}{day}",
            account_id,
            None,
            None,
            str(amount),
            None,
            None,
            None,
            datetime(2024, 1, day),
        )
        for account_id, amounts in amounts_by_account.items()
        for day, amount in enumerate(amounts, 1)
    ]
    extract_dir = write_extract(tmp_path / "extract", raw_transactions=raw_rows)
    partitioned_accounts = set()

    def spy_with_sums_before(df, *args):
        partitioned_accounts.update(row.account_id for row in df.collect())
        return with_sums_before(df, *args)

    with (
        patch.object(running_alerts, "SHORT_SERIES", 10, create=True),
        patch.object(running_alerts, "with_sums_before", spy_with_sums_before),
    ):
        alerts = stream_running_anomalies(spark, extract_dir).toArrow()
    assert partitioned_accounts == {"long", "vast"}
    assert alerts.num_rows == 3
    assert_same_rows(
        alerts,
        run_duckdb_sql(extract_dir, build_reference_sql("stream_running_anomalies")),
    )

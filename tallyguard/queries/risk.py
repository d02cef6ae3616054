"""Analyst reports that combine fraud signals and rules, and backtests against fraud labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyguard.ml.examples import LABEL_COLUMN
from tallyguard.plans.gold import compute_account_moments
from tallyguard.queries.bank import Bank
from tallyguard.runtime.scratch import materialize
from tallyguard.signals import backtests, combined
from tallyguard.signals.rules import match_enabled_rules
from tallyguard.sources.extract import RULES
from tallyguard.sources.feeds import CUSTOMERS


def transaction_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction with a 0/1 flag for each of the four fraud signals, and their sum.

    The signals are a high amount for the customer, a frequency spike that day, too many failed
    logins that day, and a rare country for the customer. Rows without a customer are never flagged.
    """
    flagged_df = combined.flag_transactions(Bank(spark, data_dir).activity())
    base_columns = ("transaction_id", "customer_id", "txn_date", "amount")
    return flagged_df.select(*base_columns, *combined.FLAGS, "signal_count")


def risk_scorecard(
    spark: SparkSession, data_dir: str, signals: combined.Signals = combined.SIGNALS
) -> DataFrame:
    """Return one row per customer who triggered any ``signals``, showing which and how often.

    Customers that appear only in the login log are included, with a null risk category.
    """
    bank = Bank(spark, data_dir)
    customers_df = bank.silver(CUSTOMERS, "risk_category")
    return combined.build_scorecard(bank.activity(), customers_df, signals)


def review_queue(
    spark: SparkSession, data_dir: str, per_day: int = combined.REVIEW_QUEUE_SIZE
) -> DataFrame:
    """Return each day's most suspicious transactions, ranked by review priority.

    Ranking is by signal count, then amount, both descending. Unflagged transactions are excluded.
    """
    queue_df = combined.build_review_queue(
        transaction_signals(spark, data_dir), per_day
    )
    return queue_df.select(
        "txn_date",
        "queue_rank",
        "transaction_id",
        "customer_id",
        "amount",
        "signal_count",
    )


def rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match between an enabled rule in the rule table and a transaction.

    A rule can filter on transaction type, account type, status, risk category, minimum amount,
    maximum transaction count for the account, and the high-value flag.
    """
    bank = Bank(spark, data_dir)
    return match_enabled_rules(bank.gold(), bank.table(RULES)).select(
        "rule_id",
        "transaction_id",
        "rule_name",
        "account_id",
        "customer_id",
        "txn_date",
        "amount",
    )


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each rule, enabled or draft, and report its true and false positives.

    ``unique_fraud_hits`` counts the frauds that no other enabled rule detects: the coverage gained
    by enabling the rule, or lost by disabling it.
    """
    bank = Bank(spark, data_dir)
    return backtests.backtest_rules(bank.gold(LABEL_COLUMN), bank.table(RULES))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate for each combination of the four signals.

    ``fraud_rate`` is relative to the combination's labelled transactions, and ``fraud_share`` to
    all fraudulent transactions.
    """
    flagged_df = combined.flag_transactions(
        Bank(spark, data_dir).activity(LABEL_COLUMN)
    )
    return backtests.backtest_signals(flagged_df)


def high_value_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    multiples: Sequence[int] = backtests.THRESHOLD_MULTIPLIERS,
) -> DataFrame:
    """Report the high-value flag's true and false positives for each multiplier in ``multiples``.

    Gold flags at two standard deviations above the mean; this shows the effect of a higher or lower
    threshold.
    """
    labelled_df = materialize(
        Bank(spark, data_dir).transactions("amount", LABEL_COLUMN)
    )
    return backtests.backtest_thresholds(
        labelled_df, compute_account_moments(labelled_df), multiples
    )


def segment_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, high-value flags and confirmed fraud by segment.

    Gold is grouped separately by four dimensions: risk category, account type, account status and
    transaction type. Null and empty values also form segments.
    """
    return backtests.summarize_segments(Bank(spark, data_dir).gold(LABEL_COLUMN))

"""Individual fraud signals and account features computed from an extract.

Rows that a signal scans more than once are materialized, so they are cleaned only once.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyguard.queries.bank import Bank
from tallyguard.runtime.scratch import materialize
from tallyguard.signals import amounts, countries, frequency, logins, rings
from tallyguard.signals.customers import with_customer
from tallyguard.sources.extract import LOGINS
from tallyguard.sources.feeds import CUSTOMERS


def customer_high_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions more than two standard deviations above their customer's mean amount.

    The mean covers all of the customer's accounts, and ``z_score`` is the distance from it in
    standard deviations. The transaction is included in its own baseline, so a customer needs at
    least six amounts before one can be flagged.
    """
    bank = Bank(spark, data_dir)
    return amounts.find_customer_outliers(
        materialize(bank.transactions("amount")), bank.owners()
    )


def high_amounts_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions more than two standard deviations above their account's leave-one-out mean.

    Excluding each amount from its own baseline allows outliers to be detected in accounts with as
    few as three transactions.
    """
    return amounts.find_leave_one_out_outliers(
        materialize(Bank(spark, data_dir).transactions("amount"))
    )


def account_prior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated transaction with its account's statistics from prior days only.

    Unlike the gold columns, these features and their high-value flag do not change when later
    transactions arrive, so they do not leak future data into model training.
    """
    transactions_df = materialize(
        Bank(spark, data_dir).transactions("txn_date", "amount")
    )
    return amounts.with_prior_statistics(transactions_df)


def clipped_account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sigma-clipped account baselines, so that large outliers do not mask smaller ones.

    Amounts more than two standard deviations above the mean are removed and the statistics
    recomputed until convergence, for at most five iterations.
    """
    return amounts.build_clipped_profiles(Bank(spark, data_dir).transactions("amount"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's approximate median, 95th and 99th percentile amounts.

    Each is an amount observed on the account. As thresholds, they are more robust to outliers than
    the mean.
    """
    return amounts.compute_amount_quantiles(
        Bank(spark, data_dir).transactions("amount")
    )


def frequency_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a customer's transaction count spiked above their historical baseline.

    The daily count must be more than two standard deviations above the mean of at least five prior
    days. Days without a transaction are excluded rather than counted as zero.
    """
    bank = Bank(spark, data_dir)
    return frequency.find_spike_days(bank.transactions("txn_date"), bank.owners())


def transaction_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamped transaction with its account's activity in the trailing hour and day.

    The windows end at the transaction and include it and all others in the same second.
    ``seconds_since_previous`` is the time since the account's last strictly earlier transaction.
    """
    return frequency.compute_velocity(
        materialize(Bank(spark, data_dir).transactions("txn_ts", "amount"))
    )


def unusual_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the countries from which a customer rarely transacts.

    A country is rare if it accounts for under 5% of a customer's transactions. Only customers with
    at least twenty transactions are considered.
    """
    bank = Bank(spark, data_dir)
    return countries.find_rare_countries(bank.transactions("country"), bank.owners())


def rapid_country_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions made in a different country within an hour of the customer's previous one.

    All of the customer's accounts are included. Transactions in the same second are ordered by id.
    """
    bank = Bank(spark, data_dir)
    return countries.find_rapid_country_changes(
        bank.transactions("txn_ts", "country"), bank.owners()
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active accounts in each country, per day and trailing week.

    This reveals a surge from one country before any individual customer looks anomalous. The
    estimates have a standard error under 1%.
    """
    return countries.estimate_active_accounts(
        Bank(spark, data_dir).transactions("txn_date", "country")
    )


def failed_login_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a customer had three or more failed logins.

    Attempts are counted by event date, however late they were logged. Timeouts are not failures,
    and a successful login does not reset the count.
    """
    return logins.find_failed_login_days(Bank(spark, data_dir).table(LOGINS))


def failed_logins_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices with failed logins for three or more customers in one day.

    This detects devices that evade per-customer thresholds by making one attempt per customer.
    """
    return logins.find_probing_devices(Bank(spark, data_dir).table(LOGINS))


def success_after_failed_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins after three or more consecutive failures, a sign of password guessing.

    The failures may span any duration and any devices. Timeouts neither count nor reset the streak.
    """
    return logins.find_successes_after_failures(Bank(spark, data_dir).table(LOGINS))


def transactions_after_failed_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose customer had three or more failed logins in the preceding hour.

    The window includes its start and excludes the transaction's timestamp.
    """
    bank = Bank(spark, data_dir)
    customer_txns_df = with_customer(
        bank.transactions("txn_ts", "amount"), bank.owners()
    )
    return logins.find_transactions_after_failures(
        customer_txns_df.select("transaction_id", "customer_id", "txn_ts", "amount"),
        logins.get_failed_logins(bank.table(LOGINS)),
    )


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into connected components by shared emails and login devices.

    The components expose fraud rings. Placeholder emails without an ``@`` and failed logins do not
    create links. Each component is identified by its minimum customer id.
    """
    bank = Bank(spark, data_dir)
    return rings.group_linked_customers(
        bank.silver(CUSTOMERS, "email"), bank.table(LOGINS)
    )

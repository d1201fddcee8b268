"""Every layer of the lake as lazy DataFrames derived straight from the feeds.

``FeedLayers`` describes, without writing anything, what the load jobs store:
clean dimensions from their latest snapshots, validated and cleaned
transaction batches, the rows the insert-only merge keeps after every batch
has loaded, the fact table and the marts.  Reports and checks use it when
they need the lake's content but not its files; the jobs in ``loads`` write
the same content incrementally.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators.partitioning import spread_if_narrow
from tallylake.plans import curated, dimensions, transactions
from tallylake.sources.feeds import read_extracts, read_feed


class FeedLayers:
    def __init__(
        self,
        txn_feed: DataFrame,
        account_feed: DataFrame,
        customer_feed: DataFrame,
        trade_feed: DataFrame,
        **join_opts,
    ):
        self.txn_feed = txn_feed
        self.account_feed = account_feed
        self.customer_feed = customer_feed
        self.trade_feed = trade_feed
        self.join_opts = join_opts

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, **join_opts) -> "FeedLayers":
        """Layers over landed feed tables ``<root>/<feed>.parquet``."""
        feeds = [read_feed(spark, root, f) for f in ("txn_feed", "account_feed", "customer_feed", "trade_feed")]
        return cls(*feeds, **join_opts)

    @classmethod
    def from_extracts(cls, spark: SparkSession, root: str, **join_opts) -> "FeedLayers":
        """Layers over raw text extracts ``<root>/<dataset>/ingest_date=YYYY-MM-DD/*``."""
        feeds = [read_extracts(spark, root, f) for f in ("txn_feed", "account_feed", "customer_feed", "trade_feed")]
        return cls(*feeds, **join_opts)

    @cached_property
    def _txn_rows(self) -> DataFrame:
        return spread_if_narrow(self.txn_feed)

    # ------------------------------------------------------------ dimensions
    @cached_property
    def customers_checked(self) -> dimensions.Checked:
        return dimensions.check_customers(self.customer_feed)

    @property
    def customers(self) -> DataFrame:
        return self.customers_checked.clean

    @cached_property
    def accounts_checked(self) -> dimensions.Checked:
        return dimensions.check_accounts(self.account_feed, self.customers, **self.join_opts)

    @property
    def accounts(self) -> DataFrame:
        return self.accounts_checked.clean

    @cached_property
    def investments_checked(self) -> dimensions.Checked:
        return dimensions.check_investments(self.trade_feed, self.customers, **self.join_opts)

    @property
    def investments(self) -> DataFrame:
        return self.investments_checked.clean

    # ---------------------------------------------------------- transactions
    @cached_property
    def transactions_checked(self) -> dimensions.Checked:
        return transactions.check_transactions(self._txn_rows, self.accounts, **self.join_opts)

    @property
    def clean_transactions(self) -> DataFrame:
        return self.transactions_checked.clean

    @cached_property
    def stored(self) -> DataFrame:
        return transactions.stored_rows_of(self.clean_transactions)

    # --------------------------------------------------------------- curated
    @cached_property
    def fact(self) -> DataFrame:
        return curated.build_fact(self.stored, self.accounts, self.customers, **self.join_opts)

    @cached_property
    def monthly_spend(self) -> DataFrame:
        return curated.monthly_spend_by_customer(self.fact)

    @cached_property
    def category_monthly(self) -> DataFrame:
        return curated.category_summary_monthly(self.fact)

    @cached_property
    def account_summary(self) -> DataFrame:
        return curated.account_summary(curated.account_totals_monthly(self.fact))

    @cached_property
    def enriched_investments(self) -> DataFrame:
        return curated.enrich_investments(self.investments, self.customers, **self.join_opts)

    @cached_property
    def portfolio(self) -> DataFrame:
        return curated.portfolio_summary(self.enriched_investments)

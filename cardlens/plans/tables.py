"""Clean tables and the fact, derived lazily from the delivered feed tables of one folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cardlens.operators.clean import clean_from_feed
from cardlens.operators.fact import application_performance
from cardlens.sources.feeds import read_feed, read_table


class FeedTables:
    """Lazy views over the tables of one data folder.

    Nothing is computed until an action runs; each property is a plan that
    Catalyst optimises together with whatever consumes it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.root, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def clean(self, name: str) -> DataFrame:
        return clean_from_feed(self.feed(name), name)

    @cached_property
    def applications(self) -> DataFrame:
        return self.clean("applications")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.clean("accounts")

    @cached_property
    def transactions(self) -> DataFrame:
        return self.clean("transactions")

    @cached_property
    def payments(self) -> DataFrame:
        return self.clean("payments")

    @cached_property
    def delinquency(self) -> DataFrame:
        return self.clean("delinquency")

    @property
    def clean_inputs(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame, DataFrame]:
        return (self.applications, self.accounts, self.transactions, self.payments, self.delinquency)

    @cached_property
    def fact(self) -> DataFrame:
        return application_performance(*self.clean_inputs)

"""User and card dimensions, delivered as monthly snapshots that may arrive out of order."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions.dates import parse_month
from cardflow.functions.money import usd
from cardflow.operators.joins import as_of_join
from cardflow.operators.ordered import latest_per_group


@dataclass(frozen=True)
class Dimension:
    """A dimension's source table, business key, arrival-order column and typed columns."""

    table: str
    keys: tuple[str, ...]
    row_id: str
    typed_columns: Callable[[], dict[str, Column]]

    @property
    def has_key(self) -> str:
        return "(" + " AND ".join(f"{key} IS NOT NULL" for key in self.keys) + ")"

    def current(self, snapshots: DataFrame) -> DataFrame:
        """Return the most recently exported row per key, with typed columns added."""
        return self._latest(snapshots, self.keys, ["exported_on", self.row_id])

    def versions(self, snapshots: DataFrame) -> DataFrame:
        """Deduplicate by key and export date, keeping the last arrival, and add typed columns."""
        return self._latest(snapshots, (*self.keys, "exported_on"), [self.row_id])

    def known_on(
        self,
        df: DataFrame,
        snapshots: DataFrame,
        as_of_date: Column,
        columns: list[str],
    ) -> DataFrame:
        """Join ``columns`` from the latest version exported on or before ``as_of_date``."""
        versions = self.versions(snapshots).select(*self.keys, "exported_on", *columns)
        return as_of_join(df, versions, self.keys, as_of_date, "exported_on")

    def _latest(
        self, snapshots: DataFrame, keys: tuple[str, ...], order: list[str]
    ) -> DataFrame:
        latest = latest_per_group(snapshots.filter(self.has_key), keys, order)
        return latest.withColumns(self.typed_columns())


def _holder_values() -> dict[str, Column]:
    return {"income_usd": usd("yearly_income"), "debt_usd": usd("total_debt")}


def _card_values() -> dict[str, Column]:
    return {
        "limit_usd": usd("credit_limit"),
        "opened_month": parse_month(F.col("opened")),
        "expires_month": parse_month(F.col("expires")),
    }


HOLDERS = Dimension("cardholders", ("user_id",), "holder_row_id", _holder_values)
CARDS = Dimension("payment_cards", ("user_id", "card"), "card_row_id", _card_values)

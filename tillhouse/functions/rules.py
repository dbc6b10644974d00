"""Business rules for customer value segmentation and stock health classification."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, greatest, lit, when

from tillhouse.functions.money import rounded_ratio


@dataclass(frozen=True)
class ValueTiers:
    """Lifetime spend thresholds for the customer value tiers."""

    medium_from: int = 2500
    medium_to: int = 9999
    high_from: int = 10000

    def segment(self, spend: Column) -> Column:
        """Return the tier name. Null spend and spend between ``medium_to`` and ``high_from`` map to 'Unknown'."""
        return (
            when(spend >= self.high_from, "High-Value")
            .when(spend.between(self.medium_from, self.medium_to), "Medium-Value")
            .when(spend < self.medium_from, "Low-Value")
            .otherwise("Unknown")
        )


@dataclass(frozen=True)
class StockPolicy:
    """Sales velocity lookback window and days-of-supply thresholds for classifying stock health."""

    pace_days: int = 90
    risk_days: int = 7
    target_days: int = 30

    def pace_start(self, as_of: date) -> date:
        """Return the start date of the sales velocity window. Both it and ``as_of`` are inclusive."""
        return as_of - timedelta(days=self.pace_days)

    def daily_units(self, units_sold: Column) -> Column:
        """Return the average units sold per day, rounded to six decimals."""
        return rounded_ratio(units_sold, lit(self.pace_days), 6)

    def days_of_supply(self, stock_level: Column, units_sold: Column) -> Column:
        """Return the days of supply at this sales velocity, rounded to one decimal, or null if no units were sold."""
        return rounded_ratio(stock_level.cast("long") * self.pace_days, units_sold, 1)

    def target_stock(self, units_sold: Column) -> Column:
        """Return the units needed to cover ``target_days`` of demand, rounded up. Negative net sales count as 0."""
        demand = greatest(units_sold, lit(0)) * self.target_days
        return call_function("div", demand + (self.pace_days - 1), lit(self.pace_days))

    def status(self, units_sold: Column, supply_days: Column) -> Column:
        """The health class. 'No Recent Sales' is left for products that sell but whose stock is unknown."""
        return (
            when(units_sold == 0, "Dead Stock")
            .when(supply_days.isNull(), "No Recent Sales")
            .when(supply_days < self.risk_days, "Stockout Risk")
            .when(supply_days < self.target_days, "Healthy")
            .otherwise("Overstocked")
        )


VALUE_TIERS = ValueTiers()
STOCK_POLICY = StockPolicy()

"""tarmac: Spark analytics for airport travel-retail sales.

The package turns raw point-of-sale extracts (sale lines, customers,
products, departures and holiday windows) into a cleaned star schema and
answers the business questions asked of it: sales trends, customer
segments, baskets, promotions, product velocity and profitability.

Every operator is a plain function from DataFrames to a DataFrame, built
from native Spark expressions so that Catalyst can prune, push down and
plan it.  Nothing is collected to the driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

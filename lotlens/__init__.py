"""lotlens: auction price analytics on Spark.

Turns captured auction pages into clean item and deal tables, keeps them
current in batch or with Structured Streaming, and reports per-item price
percentiles, typical lot sizes, liquidity, buy-or-wait signals, rarity
variants and data-quality profiles. Every operator is a function from
DataFrames to DataFrames built from Spark's native column expressions.
"""

__version__ = "0.1.0"

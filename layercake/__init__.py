"""layercake: bronze, silver and gold reporting tables built with Spark.

Raw landing tables (nested user and cart pulls, raw API responses and a
salary-survey worksheet) go through three layers: bronze keeps what arrived,
silver cleans and enriches it, and gold summarises it. Every transform is a
DataFrame function; jobs chain them and publish each layer table whole.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

"""barkeep: a Spark-native warehouse for daily market bars.

Raw JSON quote feeds and CSV price histories are decoded on executors into a
table of open, high, low, close and volume bars, kept current by idempotent
batch and streaming upserts, and analysed with windowed indicators (returns,
moving averages, volatility, drawdown, pairwise correlation) and rankings.

Every public function is a ``DataFrame -> DataFrame`` transformation built from
Spark SQL expressions, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"

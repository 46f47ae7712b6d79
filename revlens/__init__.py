"""revlens: Spark-native analytics for large tables of hotel ratings and reviews.

The package loads and cleans a review feed, enriches it from lookup tables, draws
repeatable stratified splits, explores the reviews through grouped statistics,
rankings, histograms and trends, and predicts review scores with regularised
additive-effects models and principal component regression.

Every pass over review rows runs in Spark.  Only summaries whose size is set by
the number of model features (a few numbers) are brought to the driver.
"""

__version__ = "0.1.0"

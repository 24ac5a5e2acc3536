"""marketframe: daily market time series on Spark.

Raw per-symbol price lines become typed daily bars named from a symbol
directory, bars get rolling volume features, featured bars become scaled
training samples for one next-day volume model per symbol, and saved models
score bars and prediction requests in bulk or as a stream.  Every step is a
DataFrame operation that runs over all symbols at once.
"""

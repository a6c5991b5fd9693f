"""Models trained on data lake tables: gap filling, forecasting, clustering and outlier scoring."""

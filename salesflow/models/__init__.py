"""Models trained on sales data. Fitting and inference run on the cluster over all rows."""

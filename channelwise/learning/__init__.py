"""Machine learning models trained on the sales history. Spark builds the features and MLlib fits on all customers."""

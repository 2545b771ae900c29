"""Data quality checks that profile the sources and verify that the model drops or duplicates no rows."""

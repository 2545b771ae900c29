"""Transform ERP tables into planning, demo and test datasets."""

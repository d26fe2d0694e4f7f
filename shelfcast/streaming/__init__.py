"""Incremental maintenance of weekly sales and current stock from arriving exports."""

"""Cleaning, warehousing and analysis of traveller arrival records on Spark."""

"""Tests of the catalog and recommender package."""

"""Batch jobs and analyses for listings data, implemented as DataFrame transformations."""

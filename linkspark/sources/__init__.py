"""Readers of export files and writers of the Parquet graph store."""

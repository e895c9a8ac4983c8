"""Readers and writers: Parquet tables, CSV corpora, landed status lines,
streaming session layouts, city lists and fitted models."""

"""Readers for delimited files, FASTA, JSON reports, ID lists and file listings."""

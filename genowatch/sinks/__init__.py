"""Writers for TSV, NDJSON, FASTA, ID lists and tagged snapshots."""

"""genowatch: Spark jobs for pathogen genomic surveillance data.

The package turns the day-to-day data work of a genomic surveillance team into
DataFrame transforms that run unchanged on a laptop or a large cluster:

* ``functions``  Column expressions (ID cleaning, age parsing, path parsing, tags).
* ``operators``  Relational building blocks (first/last wins, upserts, positions, running
                 aggregates, chunking, k-mer sketches, executor-side file steps).
* ``sources``    Readers for raw delivered files and archives; file listings as tables.
* ``sinks``      Writers for TSV, NDJSON, FASTA, ID lists, grouped files and tagged snapshots.
* ``plans``      End-to-end jobs built from the pieces above.
* ``streaming``  Structured Streaming ingest of arriving delivery archives.

``python -m genowatch list`` names every job; ``python -m genowatch run`` runs
one over a folder of tables.
"""

__version__ = "0.1.0"

"""Genome files of a curated catalog and the k-mer sketch index.

Accessions, assemblies and sequences are made up for the tests. The sketch is
checked against a plain per-k-mer Python version; the files by writing them
and reading them back.
"""

import os
import random

import numpy as np

from genowatch.operators import sketch
from genowatch.plans import genomes

CATALOG_SCHEMA = ("accession string, species string, family string, source_db string, completeness string, "
                  "segment string, lineage string, line_no long")
REPORT_SCHEMA = ("accession string, report_kind string, organism struct<organism_name string, tax_id long>, "
                 "annotations array<struct<assembly_accession string>>, line_no long")


def small_catalog(spark):
    catalog = spark.createDataFrame([
        ("D1", "x", "f", "GenBank", "complete", None, None, 1),
        ("D2", "x", "f", "GenBank", "complete", None, None, 2),
        ("D2", "x", "f", "GenBank", "complete", None, None, 2),
        ("S1", "x", "Orthomyxoviridae", "GenBank", "complete", "4", None, 3),
        ("S2", "x", "Orthomyxoviridae", "GenBank", "complete", "6", None, 4),
        ("S3", "x", "Orthomyxoviridae", "GenBank", "complete", "7", None, 5),
        ("S4", "x", "Hantaviridae", "GenBank", "complete", "L", None, 6),
        ("X1", "x", "f", "RefSeq", "complete", None, None, 7),
    ], CATALOG_SCHEMA)
    reports = spark.createDataFrame([
        ("S1", "gene", None, [("GCA_10",), ("GCF_99",)], 1),
        ("S2", "gene", None, [("GCA_10",)], 2),
        ("S2", "gene", None, [("GCA_10",)], 3),
        ("S3", "gene", None, [], 4),
        ("S4", "gene", None, [("gca_5",)], 5),
    ], REPORT_SCHEMA)
    return catalog, reports


def test_members_group_segments_by_assembly(spark):
    catalog, reports = small_catalog(spark)
    members = sorted(tuple(r) for r in genomes.genome_file_members(catalog, reports).collect())
    assert members == [("D1", "accession", "D1"), ("D2", "accession", "D2"),
                       ("GCA_10", "assembly", "S1"), ("GCA_10", "assembly", "S2")]


def test_genome_files_round_trip(spark, scratch_dir):
    catalog, reports = small_catalog(spark)
    members = genomes.genome_file_members(catalog, reports)
    seqs = spark.createDataFrame([
        ("D1", "ACGT\nAC\r\n"), ("S2", "TTTT"), ("S1", "GGGG"), ("X1", "CCCC"), ("D2", None),
    ], "accession string, sequence string")
    files = genomes.catalog_genome_files(members, seqs)
    rows = {(r.file_name, r.accession): r.length for r in files.collect()}
    assert rows == {("D1.fna", "D1"): 6, ("GCA_10.fna", "S1"): 4, ("GCA_10.fna", "S2"): 4}
    missing = [tuple(r) for r in genomes.missing_genomes(members, seqs).collect()]
    assert missing == [("D2", "accession", "D2")]

    out = os.path.join(scratch_dir, "genomes")
    status = {r.name: (r.n_records, r.status) for r in genomes.write_genome_files(files, out).collect()}
    assert status == {"D1": (1, "written"), "GCA_10": (2, "written")}
    assert sorted(os.listdir(out)) == ["D1.fna", "GCA_10.fna"]
    with open(os.path.join(out, "GCA_10.fna"), encoding="utf-8") as fh:
        assert fh.read() == ">S1\nGGGG\n>S2\nTTTT\n"
    with open(os.path.join(out, "D1.fna"), encoding="utf-8") as fh:
        assert fh.read() == ">D1\nACGTAC\n"


def test_all_sequences_of_an_accession_stay(spark, scratch_dir):
    members = spark.createDataFrame([("A1", "accession", "A1"), ("GCA_1", "assembly", "S1"), ("GCA_1", "assembly", "S2"), ("B", "accession", "B")], "file_key string, kind string, accession string")
    rows = [("A1", "ACGT"), ("A1", "GG\nTT"), ("A1", "GGTT"), ("S1", "AA"), ("GCA_1", "AA"), ("GCA_1", "CC"), ("B", ""), ("other", "T")]
    files = genomes.catalog_genome_files(members, spark.createDataFrame(rows, "accession string, sequence string"))
    assert sorted((r.file_key, r.sequence) for r in files.collect()) == [("A1", "ACGT"), ("A1", "GGTT"), ("GCA_1", "AA"), ("GCA_1", "CC")]
    genomes.write_genome_files(files, scratch_dir).collect()
    assert open(os.path.join(scratch_dir, "A1.fna")).read() == ">A1\nACGT\n>A1\nGGTT\n"


def brute_force_sketch(seq, k, scaled, marker_scaled):
    """Per-k-mer reference: canonical 2-bit code, MurmurHash3 finalizer, threshold."""
    mask = (1 << 64) - 1
    code = {"A": 0, "C": 1, "G": 2, "T": 3}
    comp = {"A": "T", "C": "G", "G": "C", "T": "A"}

    def mix(h):
        h ^= h >> 33
        h = (h * 0xFF51AFD7ED558CCD) & mask
        h ^= h >> 33
        h = (h * 0xC4CEB9FE1A85EC53) & mask
        return h ^ (h >> 33)

    def encode(word):
        v = 0
        for ch in word:
            v = (v << 2) | code[ch]
        return v

    out = {}
    for i in range(len(seq) - k + 1):
        word = seq[i:i + k]
        if not all(ch in "ACGTacgt" for ch in word):
            continue
        word = word.upper()
        rc = "".join(comp[ch] for ch in reversed(word))
        h = mix(min(encode(word), encode(rc)))
        if h < (1 << 64) // scaled:
            signed = h - (1 << 64) if h >= 1 << 63 else h
            out[signed] = h < (1 << 64) // marker_scaled
    return out


ODD_SEQUENCES = [
    "", "ACG", "ACGTA", "acgtacgtNNNNNacgtacgtACGTTGCA", "AAAAAAAAAAAAAAAAAAAA", "ACGTACGTACGT",
    "GATTACAéGATTACAGATTACA", "RYKMACGTACGTSWBDHV", "TTTTTGGGGGCCCCCAAAAA",
]


def test_sketch_hashes_match_brute_force():
    rng = random.Random(7)
    seqs = ODD_SEQUENCES + ["".join(rng.choice("ACGTacgtN") for _ in range(rng.randint(0, 400))) for _ in range(40)]
    for k, scaled, marker in ((5, 1, 3), (7, 3, 5), (21, 1, 2), (21, 20, 50), (32, 2, 4)):
        for s in seqs:
            hashes, markers = sketch.sketch_hashes(s, k, scaled, marker)
            got = dict(zip(hashes.tolist(), markers.tolist()))
            assert got == brute_force_sketch(s, k, scaled, marker), (s, k)


def test_sketch_index_over_rows_and_genomes(spark):
    rng = random.Random(11)
    a = "".join(rng.choice("ACGT") for _ in range(3000))
    b = "".join(rng.choice("ACGT") for _ in range(2000))
    df = spark.createDataFrame([("G1", a[:1500]), ("G1", a[1500:]), ("G1", a[:1500]), ("G2", b), ("G3", None),
                                ("G4", "NNNN")], "genome_id string, sequence string")
    index = sketch.sketch_sequences(df, k=15, scaled=4, marker_scaled=16)
    got = {}
    for r in index.collect():
        got.setdefault(r.genome_id, {})[r.hash] = r.is_marker
    want1 = {**brute_force_sketch(a[:1500], 15, 4, 16), **brute_force_sketch(a[1500:], 15, 4, 16)}
    assert got == {"G1": want1, "G2": brute_force_sketch(b, 15, 4, 16)}
    summary = {r.genome_id: (r.n_hashes, r.n_markers) for r in sketch.sketch_summary(index).collect()}
    assert summary["G1"] == (len(want1), sum(want1.values()))


def test_sketch_similarity_tracks_true_kmer_similarity():
    rng = random.Random(3)
    base = "".join(rng.choice("ACGT") for _ in range(60000))
    for rate in (0.0, 0.005, 0.02):
        mutated = "".join(rng.choice("ACGT".replace(ch, "")) if rng.random() < rate else ch for ch in base)
        true_a = set(sketch.mix64(sketch.canonical_kmer_codes(base, 21)).tolist())
        true_b = set(sketch.mix64(sketch.canonical_kmer_codes(mutated, 21)).tolist())
        true_j = len(true_a & true_b) / len(true_a | true_b)
        ha, _ = sketch.sketch_hashes(base, 21, 20, 50)
        hb, _ = sketch.sketch_hashes(mutated, 21, 20, 50)
        est = np.intersect1d(ha, hb).size / np.union1d(ha, hb).size
        assert abs(est - true_j) < 0.05, (rate, est, true_j)


def test_curate_and_publish_a_refresh(spark, scratch_dir):
    from genowatch.plans import catalog as cat

    catalog, reports = small_catalog(spark)
    pandemic = "Betacoronavirus pandemicum"
    catalog = catalog.unionByName(spark.createDataFrame([
        ("R1", pandemic, "f", "GenBank", "complete", None, "B.1.1", 8),
        ("R0", pandemic, "f", "GenBank", "complete", None, "B.2", 9),
        ("R2", pandemic, "f", "GenBank", "complete", None, "BA.2", 10),
        ("R3", pandemic, "f", "GenBank", "complete", None, "XBB.1", 11),
    ], CATALOG_SCHEMA))
    reports = reports.unionByName(spark.createDataFrame([
        ("D1", "virus", ("Virus d1", 1), None, 6), ("GCA_10", "assembly", ("Segmented ten", 2), None, 7),
        ("R3", "virus", ("Not selected", 3), None, 8),
    ], REPORT_SCHEMA))
    lineages = spark.createDataFrame([("B.1.1.7",), ("BA.5",), (None,)], "name string")
    seqs = spark.createDataFrame([(a, "ACGT" * 3) for a in ("D1", "D2", "S1", "R0", "R2", "R3")],
                                 "accession string, sequence string")
    refresh = genomes.curate_genome_catalog(catalog, reports, seqs, n=1, chunk_size=2,
                                            lineage_roots=cat.roots_of_lineages(lineages))
    order = [(r.pos, r.accession, r.source, r.chunk) for r in refresh.accession_list.orderBy("pos").collect()]
    # the repeated catalog row of D2 stays in the download list
    assert order == [(0, "D1", "direct", 1), (1, "D2", "direct", 1), (2, "D2", "direct", 2),
                     (3, "R0", "representative", 2), (4, "R2", "representative", 3)]
    assert [tuple(r) for r in refresh.missing.collect()] == [("GCA_10", "assembly", "S2")]

    out = os.path.join(scratch_dir, "refresh")
    status = {r.name: r.n_records for r in genomes.publish_genome_catalog(refresh, out).collect()}
    assert status == {"D1": 1, "D2": 1, "R0": 1, "R2": 1, "GCA_10": 1}
    chunk2 = [n for n in os.listdir(os.path.join(out, "accessions", "chunk=2")) if n.startswith("part-")]
    lines = [ln for n in sorted(chunk2) for ln in open(os.path.join(out, "accessions", "chunk=2", n)).read().split()]
    assert lines == ["D2", "R0"]
    listed = [ln for n in sorted(os.listdir(os.path.join(out, "genome_files"))) if n.startswith("part-")
              for ln in open(os.path.join(out, "genome_files", n)).read().split()]
    assert listed == ["D1.fna", "D2.fna", "GCA_10.fna", "R0.fna", "R2.fna"]
    assert sorted(os.listdir(os.path.join(out, "genomes"))) == sorted(listed)
    taxa = spark.read.options(sep="\t", header="true").csv(os.path.join(out, "taxon_map"))
    assert sorted(tuple(r) for r in taxa.collect()) == [("D1", "Virus d1"), ("GCA_10", "Segmented ten")]


def test_sketch_plan_hashes_in_arrow_batches(spark):
    df = spark.createDataFrame([("G1", "ACGT" * 30)], "genome_id string, sequence string")
    plan = sketch.sketch_sequences(df)._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan and "BatchEvalPython" not in plan and "HashAggregate" in plan

"""Presets that define the cleansing jobs: renames, kept columns and profiles."""

from __future__ import annotations

from dataclasses import dataclass

# Specimen-feed renames: raw column -> entity column ("strain" becomes the key).
SPECIMEN_RENAMES = {
    "strain": "specimen_id",
    "gisaid_epi_isl": "gisaid_accession",
    "Nextstrain_clade": "nextclade_clade",
    "vendor": "sequencing_lab",
    "location": "county",
    "GISAID_clade": "gisaid_clade",
    "pangolin_lineage": "pango_lineage",
    "date": "collection_date",
}

# Specimen entity columns kept after renaming (output keeps input order).
SPECIMEN_KEEP = (
    "specimen_id", "age", "authors", "country", "country_exposure", "date_submitted",
    "division", "division_exposure", "host", "originating_lab", "pango_lineage",
    "region", "region_exposure", "segment", "sex", "submitting_lab", "url", "virus",
    "gisaid_accession", "nextclade_clade", "gisaid_clade", "county", "collection_date",
)

# Raw columns a specimen delivery must have.
SPECIMEN_REQUIRED = ("strain", "date", "date_submitted", "age")

# The island lab's own uploads carry this text in their strain.
ISLAND_LAB_MARK = "PR-CVL"
# The partner lab's state prefix, removed from raw strains (and from cleaned names).
PARTNER_PREFIX = "hCoV-19/USA/CA-"
PARTNER_PREFIX_CLEAN = "hCoV-19_USA_CA-"
# The partner lab's IDs end in a five-character year suffix such as "/2021".
PARTNER_SUFFIX_LEN = 5

# Vendor-feed renames and kept columns.
VENDOR_RENAMES = {
    "vendor_accession": "specimen_id",
    "GISAID_accession": "gisaid_accession",
    "clade_Nextclade_clade": "nextclade_clade",
    "lineage_PANGO_lineage": "pango_lineage",
    "vendor": "sequencing_lab",
}
VENDOR_KEEP = (
    "specimen_id", "collection_date", "county", "gisaid_accession", "nextclade_clade",
    "pango_lineage", "sequencing_lab", "state", "zip",
)


@dataclass(frozen=True)
class SpecimenProfile:
    """Feed-specific rules for specimen cleansing.

    ``island``: drop the lineage column and the island lab's own uploads.
    ``partner``: strip the partner lab's state prefix and year suffix from IDs.
    """

    island: bool = False
    partner: bool = False


DEFAULT = SpecimenProfile()
ISLAND = SpecimenProfile(island=True)
PARTNER = SpecimenProfile(partner=True)
BOTH = SpecimenProfile(island=True, partner=True)

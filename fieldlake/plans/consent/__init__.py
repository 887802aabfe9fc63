"""Tracking of informed-consent forms (ICF), from the nightly snapshots in metadata.icf_hist."""

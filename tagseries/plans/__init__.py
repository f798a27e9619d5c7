"""End-to-end jobs: window exports, slice and normalise, lab extracts, sheet join."""

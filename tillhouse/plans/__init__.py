"""Warehouse jobs: raw loads, model builds, the nightly refresh, exports and sampling."""

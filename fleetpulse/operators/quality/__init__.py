"""Curation of raw exports and data-quality reports."""

from fleetpulse.operators.quality.ingest import *

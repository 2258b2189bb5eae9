"""Readers of landed extracts and stored tables, and the flow-page extractor."""

from eodspark.sources.landed import Landed

__all__ = ["Landed"]

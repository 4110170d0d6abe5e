"""DataFrame -> DataFrame operators: cleaning, quality, diagnostics, measures and costs."""

from . import cleaning, diagnostics, measures, quality

__all__ = ["cleaning", "diagnostics", "measures", "quality"]

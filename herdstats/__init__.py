"""Wildlife population analytics on Spark: collar records, survival, herd composition and abundance."""

__version__ = "0.1.0"

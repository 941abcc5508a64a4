"""PySpark analytics for labelled text corpora and vessel position logs."""

__version__ = "0.1.0"

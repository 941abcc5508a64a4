"""Analyses of a vessel position log.

Each analysis takes the raw ``log``: the nine string columns of
:data:`lexwake.sources.log.LOG_COLUMNS`, one row per report, including invalid records. Required
columns differ between analyses, so each filters its own input and the log is not cleaned up front.
"""

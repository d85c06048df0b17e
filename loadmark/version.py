"""The library version, recorded in the ledger for runs that do not specify their own."""

__version__ = "0.1.0"

"""The jobs of a warehouse for chain transactions, share trades and partner revenue.

Every job is a function of a session and ``data_dir``, the folder that holds one Parquet table
``<name>.parquet`` per input, and returns a DataFrame. A job that stores tables also takes a
``warehouse``; without one it works in a new warehouse in the session's shared folder.
"""

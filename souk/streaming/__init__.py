"""The cleaning rules applied to tables that arrive as streams.

Sources are folders that receive Parquet files over time; each row carries an
arrival-order column (an offset, a sequence number).  State lives in the
checkpoint, so a stopped stream restarts where it left off, and the file sink
commits each micro-batch exactly once.
"""

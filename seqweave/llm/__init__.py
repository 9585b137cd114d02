"""Operators for preparing text corpora: archives, deduplication, filtering, mixing and
token output.  Every operator reads only the columns it names, so further columns of the
input never clash with its own."""

"""Reusable DataFrame operators with column names as arguments."""

from snowcart.operators.firstrow import first_rows
from snowcart.operators.joins import broadcast_if_small
from snowcart.operators.numbering import number_rows, rank_desc
from snowcart.operators.stats import safe_corr

__all__ = ["first_rows", "broadcast_if_small", "number_rows", "rank_desc", "safe_corr"]

"""Pastoral care: the watchlist and models fitted on the whole student population."""

"""Analyses implemented as DataFrame transformations. Monetary values remain exact decimals."""

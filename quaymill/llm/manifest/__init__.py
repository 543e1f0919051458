"""A Merkle manifest that commits to every row of a dataset, and the bitmap index that assigns leaf positions."""

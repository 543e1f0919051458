"""Operators that transform sales, inventory and disaster alerts into the surge feature table."""

"""Tokenization, detokenization and compressed storage of token ids."""

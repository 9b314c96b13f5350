"""Preparation of text corpora for training: cleaning, joins, mixing and output."""

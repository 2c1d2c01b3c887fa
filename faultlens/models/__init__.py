"""Embedding and text models, as the jobs see them."""

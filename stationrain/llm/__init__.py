"""Preparing text corpora for language-model training: filtering, removing
repeats, scoring, identifying languages, mixing, packing, sharding, searching
and checking stored archives."""

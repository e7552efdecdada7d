"""Preparing text corpora for language-model training: filters, de-duplication,
decontamination, scoring, token accounting, packing and vector search."""

"""Preparing text corpora for language-model training: filters, de-duplication, redaction,
token counts and packing, each an operator over a table of documents."""

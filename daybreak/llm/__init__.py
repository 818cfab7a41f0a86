"""Text preprocessing for language-model training: filtering, deduplication, redaction, mixing and tokenisation.

Documents are rows with an integer `doc_id` and a string `text`. Unless documented otherwise, operators preserve all
input rows and columns, overwrite input columns that share a name with an output column, treat null text as empty,
process text of any length without truncation, and return an empty DataFrame for empty input.
"""

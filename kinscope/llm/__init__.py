"""Text preprocessing for LLM training: extraction, filtering, deduplication and packing.

Operators take DataFrames with `doc_id` and `text`, or `page_id`, `url` and `html`. Each input row
is treated as a separate document, even if its id is null or duplicated. Extra columns are ignored
regardless of name, except that row-filtering operators pass them through unchanged.
"""
